"""Solve a large linear system whose unknowns are coupled through a bipartite node-pool graph.

A pool is a group of nodes, such as the products in a basket or the sellers of a product. The
pairwise matrix is never built: values are aggregated per pool and joined back to the nodes.

The method is Jacobi-preconditioned conjugate gradients, in the form of Chronopoulos and Gear
(1989), which materializes its vectors once per iteration. Each iteration collects only three
scalars to the driver. The links are stored twice, partitioned by node and by pool, so an
iteration shuffles values but no links.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyhouse.scratch import materialize
from tallyhouse.session import get_num_partitions, temporary_settings

log = logging.getLogger(__name__)

# To limit skew, a node or pool with more links than this is salted across several tasks.
# The `lane` column holds the salt, and `lanes` and `pool_lanes` the number of salt buckets.
LINKS_PER_TASK = 500_000

_CONSTANT_COLUMNS = ("own", "diagonal", "tolerance", "lanes")
_ITERATION_COLUMNS = ("value", "residual", "direction", "image")


def solve_pooled_system(
    equations: DataFrame, links: DataFrame, max_iterations: int = 500
) -> DataFrame:
    """Solve `own * value - inflow = target` and return `equations` with each node's `value`.

    `links` has one row per `node` and `pool` with a `weight`. A pool's value is the weighted sum
    of its nodes' values, and a node's inflow is the weighted sum of its pools' values. `own` must
    be large enough to make the system positive definite. On return, each equation's absolute
    residual is within its `tolerance`.
    """
    # Use numeric surrogate keys, since the ids are shuffled on every iteration.
    equations = materialize(equations.withColumn("id", monotonically_increasing_id()))
    num_salts = ceil(count("*") / LINKS_PER_TASK)
    pools = links.groupBy("pool").agg(num_salts.alias("pool_lanes"))
    pools = materialize(pools.withColumn("pool_id", monotonically_increasing_id()))
    links = links.join(pools, "pool").join(equations.select("node", "id"), "node")
    links = materialize(links.select("id", "pool_id", "pool_lanes", "weight"))

    squared_weight_sum = F.sum(col("weight") ** 2)
    node_stats = materialize(
        links.groupBy("id").agg(
            squared_weight_sum.alias("echo"), num_salts.alias("lanes")
        )
    )
    num_partitions = get_num_partitions(
        links.sparkSession, links.count(), LINKS_PER_TASK
    )
    node_links = materialize(links.join(node_stats.select("id", "lanes"), "id"))
    partitioned_links = (
        _materialize_partitioned_links(
            node_links, "id", pmod(xxhash64("pool_id"), "lanes"), num_partitions
        ),
        _materialize_partitioned_links(
            links, "pool_id", pmod(xxhash64("id"), "pool_lanes"), num_partitions
        ),
    )
    state = equations.join(node_stats, "id", "left").selectExpr(
        "id",
        "own",
        "own - zeroifnull(echo) AS diagonal",
        "tolerance",
        "lanes",
        "target AS residual",
        *(f"0D AS {name}" for name in ("value", "direction", "image")),
    )
    scaled_residual = col("residual") / col("diagonal")
    residual_matvec = col("own") * scaled_residual - zeroifnull("inflow")
    state_aggs = [
        F.sum(name).alias(name)
        for name in (*_CONSTANT_COLUMNS, *_ITERATION_COLUMNS, "inflow")
    ]
    scalar_aggs = [
        F.sum(col("residual") * scaled_residual).alias("energy"),
        F.sum(residual_matvec * scaled_residual).alias("curvature"),
        count_if(F.abs("residual") > col("tolerance")).alias("unsolved"),
    ]

    step_size = prev_rho = None
    for iteration in range(max_iterations):
        inflows = _through_pools(
            state.select("id", "lanes", scaled_residual.alias("probe")),
            *partitioned_links,
        )
        state = (
            state.unionByName(inflows, allowMissingColumns=True)
            .groupBy("id")
            .agg(*state_aggs)
        )
        state = materialize(state)
        rho, curvature, num_unconverged = state.agg(*scalar_aggs).first()
        if not num_unconverged:
            log.info("solved in %d steps", iteration)
            return equations.join(state.select("id", "value"), "id").drop("id")

        beta = rho / prev_rho if iteration else 0.0
        step_size = rho / (
            curvature - beta * rho / step_size if iteration else curvature
        )
        prev_rho = rho
        direction = scaled_residual + beta * col("direction")
        direction_matvec = residual_matvec + beta * col("image")
        state = state.withColumns(
            {
                "value": col("value") + step_size * direction,
                "residual": col("residual") - step_size * direction_matvec,
                "direction": direction,
                "image": direction_matvec,
                "inflow": lit(0.0),
            }
        )
    raise ArithmeticError(
        f"{num_unconverged} equations are still unsolved after {max_iterations} steps"
    )


def _materialize_partitioned_links(
    links: DataFrame, end: str, salt: Column, num_partitions: int
) -> DataFrame:
    """Materialize the links so that a join on `end` and `lane` neither shuffles nor sorts them."""
    links = links.withColumn("lane", salt).drop("lanes")
    # Disable AQE: a checkpoint preserves partitioning only if it is known before execution.
    with temporary_settings(
        links.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        return materialize(
            links.repartition(num_partitions, end, "lane").sortWithinPartitions(
                end, "lane"
            )
        )


def _through_pools(
    probes: DataFrame, by_node: DataFrame, by_pool: DataFrame
) -> DataFrame:
    def explode_salts(df: DataFrame, num_salts_col: str) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(sequence(0, {num_salts_col} - 1)) AS lane"
        ).drop(num_salts_col)

    node_messages = by_node.join(explode_salts(probes, "lanes"), ["id", "lane"])
    pool_sums = node_messages.groupBy("pool_id", "pool_lanes").agg(
        expr("sum(weight * probe) AS held")
    )
    pool_messages = by_pool.join(
        explode_salts(pool_sums, "pool_lanes"), ["pool_id", "lane"]
    )
    return pool_messages.selectExpr("id", "weight * held AS inflow")
