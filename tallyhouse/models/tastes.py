"""Cluster products by their buyers, using belief propagation on the purchase graph.

The model assigns each product to one group, and each customer a preferred group that accounts for
a share of their purchases. Along each edge, the product and customer exchange messages based on
their *other* edges (Decelle et al., Physical Review E 84, 2011). Excluding the edge itself stops a
rarely bought product from reinforcing its own belief, which is where matrix factorisation fails
on a large catalog. IDs remain strings and need no indexing.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tallyhouse.scratch import materialize, scratch_tables
from tallyhouse.session import get_num_partitions

# The assumed share of a customer's purchases that come from their preferred group.
_LOYALTY = 0.5
_ENDPOINT_COLUMNS = ("customer_id", "product_id")
# Target number of purchases, each with a belief vector, per task.
PURCHASES_PER_TASK = 200_000


def taste_groups(purchases: DataFrame, groups: int = 24, sweeps: int = 6) -> DataFrame:
    """Return (product_id, group) from distinct purchases, seeding each group with a best seller."""
    by_buyers = [desc("count"), "product_id"]
    seeds = purchases.groupBy("product_id").count().orderBy(by_buyers).limit(groups)
    seeds = seeds.withColumn("seed", row_number().over(Window.orderBy(by_buyers)))
    initial_belief = transform(
        sequence(lit(1), lit(groups)),
        lambda group: coalesce((group == col("seed")).cast("double"), lit(1 / groups)),
    )
    edges = purchases.join(broadcast(seeds), "product_id", "left")
    edges = edges.select(*_ENDPOINT_COLUMNS, initial_belief.alias("belief"))
    n_partitions = get_num_partitions(
        purchases.sparkSession, purchases.count(), PURCHASES_PER_TASK
    )
    skewed_keys = {end: _find_skewed_keys(purchases, end) for end in _ENDPOINT_COLUMNS}
    with scratch_tables(purchases.sparkSession) as store:
        for end in _ENDPOINT_COLUMNS * sweeps:
            metrics = Observation()
            edges = store(
                edges.observe(
                    metrics, _per_group_array("avg(belief[{}])", groups).alias("sizes")
                )
            )
            totals = _with_totals(
                edges, end, metrics.get["sizes"], skewed_keys[end], n_partitions
            )
            edges = _with_leave_one_out_beliefs(totals)
        best_group = array_position("total", array_max("total"))
        return materialize(
            totals.select("product_id", best_group.alias("group")).distinct()
        )


def _find_skewed_keys(purchases: DataFrame, end: str) -> DataFrame | None:
    """Return keys too large for one task with their salt bucket count (`lanes`), or None."""
    n_buckets = ceil(count("*") / PURCHASES_PER_TASK).alias("lanes")
    skewed_keys = materialize(
        purchases.groupBy(end).agg(n_buckets).filter(col("lanes") > 1)
    )
    return None if skewed_keys.isEmpty() else broadcast(skewed_keys)


def _with_totals(
    edges: DataFrame,
    end: str,
    sizes: list[float | None],
    skewed_keys: DataFrame | None,
    n_partitions: int,
) -> DataFrame:
    """Add each edge's `evidence` and the `total` per `end` key, shuffling the beliefs once.

    Totals for the few `skewed_keys` are pre-aggregated, so their edges can be salted across
    partitions.
    """
    evidence = _purchase_log_odds(sizes)
    groups = len(sizes)
    keys = [end] if skewed_keys is None else [end, "lane"]
    total = _per_group_array(
        f"sum(evidence[{{}}]) OVER (PARTITION BY {', '.join(keys)})", groups
    )
    if skewed_keys is not None:
        skewed_edges = edges.join(skewed_keys, end).withColumn("evidence", evidence)
        sums = _per_group_array("sum(evidence[{}])", groups).alias("crowd_total")
        edges = edges.join(
            broadcast(skewed_edges.groupBy(end, "lanes").agg(sums)), end, "left"
        )
        edges = edges.withColumn("lane", pmod(xxhash64(*_ENDPOINT_COLUMNS), "lanes"))
        total = coalesce("crowd_total", total)
    partitioned = edges.repartition(n_partitions, *keys)
    return partitioned.withColumn("evidence", evidence).withColumn("total", total)


def _per_group_array(template: str, groups: int) -> Column:
    return expr(f"array({', '.join(map(template.format, range(groups)))})")


def _purchase_log_odds(sizes: list[float | None]) -> Column:
    """Return a purchase's log-odds contribution per group. Larger groups get less weight."""
    gains = ", ".join(f"{_LOYALTY / (1 - _LOYALTY) / (size or 1):e}" for size in sizes)
    return expr(
        f"zip_with(belief, array({gains}), (chance, gain) -> ln(1 + chance * gain))"
    )


def _with_leave_one_out_beliefs(edges: DataFrame) -> DataFrame:
    """Set `belief` to the softmax of `total` minus the row's own `evidence`."""
    # Bind the maximum and the sum to lambda arguments so that they are evaluated once per row.
    odds = "transform(array(array_max(rest)), top -> transform(rest, x -> exp(x - top)))[0]"
    belief = "aggregate(odds, 0D, (a, b) -> a + b, whole -> transform(odds, x -> float(x / whole)))"
    return (
        edges.selectExpr(
            *_ENDPOINT_COLUMNS,
            "zip_with(total, evidence, (whole, own) -> whole - own) AS rest",
        )
        .selectExpr(*_ENDPOINT_COLUMNS, f"{odds} AS odds")
        .selectExpr(*_ENDPOINT_COLUMNS, f"{belief} AS belief")
    )
