"""Exact co-purchase counts that scale to very large orders.

A basket is the set of products in one order. Enumerating its pairs is quadratic in its size, so
each product *holds out* its few largest wide baskets (prefix filtering): candidate pairs come only
from its other baskets, and overlap in the held-out ones is counted by lookups. The largest basket
is held out by all its products, so its pairs are never enumerated. In a narrow basket a product
pairs with at most `WIDE_BASKET_THRESHOLD` others, so that work is linear in the number of rows.

When individual pairs aren't needed, products with the same set of wide baskets (their *signature*,
stored as `kind`) are first collapsed into one representative. Only representatives are paired,
however many large orders overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import attach, union_all
from tallyhouse.scratch import materialize

# Baskets with more products than this are wide. It affects performance only, never results.
WIDE_BASKET_THRESHOLD = 32
# Baskets are salted into tiles of about this many products to spread the join across tasks.
TILE_SIZE = 1024


def basket_members(items: DataFrame) -> DataFrame:
    """Return the distinct non-null (order_id, product_id) pairs."""
    return items.select("order_id", "product_id").dropna().distinct()


def with_basket_size(members: DataFrame, fewest: int = 2) -> DataFrame:
    """Add basket `size`, keep baskets with at least `fewest` products, and materialize."""
    sizes = members.groupBy("order_id").agg(count("*").alias("size"))
    return materialize(
        attach(members, sizes.filter(col("size") >= fewest), "order_id", how="inner")
    )


def encode_basket_ids(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return `with_basket_size` rows with integer IDs, and a `product_id` to `number` mapping.

    Integer IDs greatly reduce the size of downstream shuffles.
    """
    row_id = monotonically_increasing_id()
    sizes = (
        members.groupBy("order_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= 2)
    )
    baskets = materialize(sizes.withColumn("basket", row_id))
    joined = materialize(members.join(baskets, "order_id").drop("order_id"))
    products = materialize(
        joined.select("product_id").distinct().withColumn("number", row_id)
    )
    encoded = joined.join(products, "product_id").select("basket", "number", "size")
    return materialize(encoded.toDF("order_id", "product_id", "size")), products


def find_frequent_pairs(
    members: DataFrame, at_least: int, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return product pairs sharing `at_least` baskets, with pair and per-product order counts.

    Each product holds out at most `at_least - 1` baskets, so any pair that reaches the threshold
    must also co-occur in a basket that is not held out.
    """
    if at_least < 1:
        raise ValueError("at_least must be at least 1")
    frequent = _filter_frequent_products(members, at_least)
    candidates = _join_basket_partners(
        _exclude_held_out_baskets(_with_held_out_baskets(frequent, at_least - 1, wide)),
        _as_partners(frequent),
    )
    return (
        _count_shared_baskets(
            candidates.filter(col("product_id") < col("partner")), frequent, wide
        )
        .filter(col("shared") >= at_least)
        .select("product_id", "partner", "shared", "orders", "partner_orders")
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
    )


def find_strong_links(
    members: DataFrame,
    at_least: int,
    min_pct: int,
    max_held_out: int = 4,
    wide: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return enough (product_id, partner) links to connect all strongly linked products.

    A link is strong if the products share `at_least` baskets and at least `min_pct` per cent of
    each product's baskets. Products with the same signature and support threshold, or whose
    thresholds are met by the same held-out baskets, form a clique, which is emitted as a star.
    """
    # From here on, `orders` is the product's support threshold: the shared baskets a link needs.
    min_support = greatest(lit(at_least), ceil(col("orders") * min_pct / 100))
    frequent = _filter_frequent_products(members, at_least).withColumn(
        "orders", min_support
    )
    is_strong = col("shared") >= greatest("orders", "partner_orders")
    signatures = _wide_basket_signatures(frequent, wide)
    narrow_links = _narrow_basket_pairs(frequent, signatures, wide, "orders").filter(
        is_strong
    )

    eligible = (
        frequent.filter(col("size") > wide)
        .join(signatures, "product_id")
        .filter("wide_orders >= orders")
    )
    representatives = eligible.groupBy("kind", "orders").agg(
        F.min("product_id").alias("partner")
    )
    star_links = materialize(attach(eligible, representatives, "kind", "orders"))
    links = [narrow_links, star_links]
    rep_members = star_links.filter("product_id = partner").select(
        "order_id", "product_id", "orders"
    )
    if not rep_members.isEmpty():
        links += _find_links_by_prefix_filtering(
            with_basket_size(rep_members), is_strong, max_held_out, wide
        )
    return union_all(df.select("product_id", "partner") for df in links)


def count_partners(
    members: DataFrame, max_held_out: int = 8, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Count distinct co-purchased products for each product in the output of `with_basket_size`."""
    signatures = _wide_basket_signatures(members, wide)
    representatives = signatures.groupBy("kind").agg(
        F.min("product_id").alias("product_id"), count("*").alias("stands_for")
    )
    rep_members = (
        members.filter(col("size") > wide)
        .drop("size")
        .join(representatives, "product_id")
    )
    counts = _weighted_neighbour_counts(
        with_basket_size(rep_members.drop("kind"), fewest=1), max_held_out, wide
    )
    signature_counts = counts.join(representatives, "product_id").select(
        "kind", (col("reach") - 1).alias("count")
    )
    narrow_only_pairs = _narrow_basket_pairs(members, signatures, wide).filter(
        "shared_wide = 0"
    )
    return (
        narrow_only_pairs.select(
            explode(array("product_id", "partner")).alias("product_id")
        )
        .withColumn("count", lit(1))
        .union(
            attach(signatures, signature_counts, "kind").select("product_id", "count")
        )
        .groupBy("product_id")
        .agg(F.sum("count").alias("partner_count"))
    )


def _wide_basket_signatures(members: DataFrame, wide: int) -> DataFrame:
    """Return the count (`wide_orders`) and 128-bit hash (`kind`) of each product's wide baskets.

    Products without a wide basket are omitted.
    """
    hashes = [
        bit_xor(xxhash64(lit(salt), "order_id")).alias(salt) for salt in ("a", "b")
    ]
    return materialize(
        members.filter(col("size") > wide)
        .groupBy("product_id")
        .agg(count("*").alias("wide_orders"), struct(*hashes).alias("kind"))
    )


def _narrow_basket_pairs(
    members: DataFrame, signatures: DataFrame, wide: int, *extra_cols: str
) -> DataFrame:
    """Return pairs that co-occur in a narrow basket, with `shared` and `shared_wide` counts."""
    product_cols = ["product_id", "wide_orders", *extra_cols]
    partner_cols = ["partner", *(f"partner_{name}" for name in product_cols[1:])]
    narrow = members.filter(col("size") <= wide).join(signatures, "product_id", "left")
    narrow = narrow.select("order_id", *product_cols)
    pairs = materialize(
        narrow.join(narrow.toDF("order_id", *partner_cols), "order_id")
        .filter(col("product_id") < col("partner"))
        .groupBy(*product_cols, *partner_cols)
        .count()
    )
    # Expand the product with fewer wide baskets, then semi-join to find the other in each basket.
    pair = array("product_id", "partner")
    has_fewer = col("wide_orders") <= col("partner_wide_orders")
    ordered_pair = when(has_fewer, pair).otherwise(reverse(pair))
    wide_members = members.filter(col("size") > wide).select("order_id", "product_id")
    wide_counts = (
        pairs.dropna(subset=["wide_orders", "partner_wide_orders"])
        .withColumns({"lister": ordered_pair[0], "sought": ordered_pair[1]})
        .join(wide_members.toDF("order_id", "lister"), "lister")
        .join(wide_members.toDF("order_id", "sought"), ["order_id", "sought"], "semi")
        .groupBy("product_id", "partner")
        .agg(count("*").alias("shared_wide"))
    )
    counts = pairs.join(wide_counts, ["product_id", "partner"], "left").fillna(
        {"shared_wide": 0}
    )
    return counts.withColumn("shared", col("count") + col("shared_wide"))


def _find_links_by_prefix_filtering(
    members: DataFrame, is_strong: Column, max_held_out: int, wide: int
) -> list[DataFrame]:
    """Return strong candidate pairs, and star links where held-out baskets alone meet `orders`."""
    members = materialize(_with_held_out_baskets(members, max_held_out, wide))
    partners = (
        _as_partners(members).withColumn("partner_holds", size("held") > 0).drop("held")
    )
    # A partner with no held-out baskets generates all its own pairs, so one direction is enough.
    is_needed = (col("product_id") < col("partner")) | col("partner_holds")
    candidates = _count_shared_baskets(
        _join_basket_partners(_exclude_held_out_baskets(members), partners).filter(
            is_needed
        ),
        members,
        wide,
    )

    held_out_sets = members.filter(get("held", 0) == col("order_id"))
    cliques = held_out_sets.withColumn("baskets", explode(_subsets("held")))
    cliques = cliques.filter(size("baskets") >= col("orders"))
    centres = cliques.groupBy("baskets").agg(F.min("product_id").alias("partner"))
    return [
        candidates.filter(is_strong),
        attach(cliques, centres, "baskets", how="inner"),
    ]


def _weighted_neighbour_counts(
    members: DataFrame, max_held_out: int, wide: int
) -> DataFrame:
    """Sum the `stands_for` weights of each product's distinct neighbours, including itself.

    Held-out baskets are processed from largest to smallest, each contributing the members absent
    from the larger ones. That contribution is computed once for all products with the same larger
    baskets. The remaining baskets are then joined per product.
    """
    memberships = materialize(
        _with_held_out_baskets(members.drop("stands_for"), max_held_out, wide)
    )
    rank = array_position("held", col("order_id")).cast("int")
    held_out = memberships.filter(rank > 0).withColumn(
        "held", F.slice("held", 1, rank - 1)
    )
    held_out = held_out.withColumn("basket", col("order_id"))

    def count_new_neighbours(probes: DataFrame, key: str) -> DataFrame:
        candidates = (
            _join_basket_partners(probes, members)
            .select(key, "held", "partner", "stands_for")
            .distinct()
        )
        unseen = _with_held_out_overlap(candidates, members, wide).filter(
            col("times_held") == 0
        )
        return unseen.groupBy(key, "held").agg(F.sum("stands_for").alias("count"))

    basket_counts = count_new_neighbours(
        held_out.drop("product_id").distinct(), "basket"
    )
    held_out_counts = attach(held_out, basket_counts, "basket", "held", how="inner")
    remaining_counts = count_new_neighbours(
        _exclude_held_out_baskets(memberships), "product_id"
    )
    return (
        held_out_counts.select("product_id", "count")
        .union(remaining_counts.select("product_id", "count"))
        .groupBy("product_id")
        .agg(F.sum("count").alias("reach"))
    )


def _filter_frequent_products(members: DataFrame, at_least: int) -> DataFrame:
    """Keep products in `at_least` baskets, add that count as `orders`, then `with_basket_size`."""
    frequent = members.groupBy("product_id").agg(count("*").alias("orders"))
    frequent = frequent.filter(col("orders") >= at_least)
    return with_basket_size(attach(members, frequent, "product_id", how="inner"))


def _exclude_held_out_baskets(members: DataFrame) -> DataFrame:
    return members.filter(~array_contains("held", col("order_id")))


def _as_partners(members: DataFrame) -> DataFrame:
    return members.withColumnRenamed("orders", "partner_orders")


def _count_shared_baskets(
    candidates: DataFrame, members: DataFrame, wide: int
) -> DataFrame:
    """Return one row per candidate pair, with its total number of `shared` baskets."""
    pairs = candidates.groupBy(
        "product_id", "partner", "orders", "partner_orders", "held"
    ).count()
    shared = col("count") + col("times_held")
    return _with_held_out_overlap(pairs, members, wide).withColumn("shared", shared)


def _subsets(ids: str) -> Column:
    def extend_subsets(subsets: Column, item: Column) -> Column:
        return concat(
            subsets, transform(subsets, lambda subset: array_append(subset, item))
        )

    return aggregate(ids, array(array()).cast("array<array<string>>"), extend_subsets)


def _with_held_out_baskets(
    members: DataFrame, max_held_out: int, wide: int
) -> DataFrame:
    """Add `held`: the product's `max_held_out` largest wide baskets, largest first."""
    largest_first = Window.partitionBy("product_id").orderBy(desc("size"), "order_id")
    held_out = (
        members.filter(col("size") > wide)
        .withColumn("rank", row_number().over(largest_first))
        .filter(col("rank") <= max_held_out)
        .groupBy("product_id")
        .agg(
            sort_array(collect_list(struct("rank", "order_id")))["order_id"].alias(
                "held"
            )
        )
    )
    empty = array().cast(held_out.schema["held"].dataType)
    return attach(members, held_out, "product_id").withColumn(
        "held", coalesce("held", empty)
    )


def _join_basket_partners(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Join each probe row to its basket's members as `partner`, salting the join key by tile."""
    n_tiles = ceil(col("size") / TILE_SIZE)
    partners = members.withColumnRenamed("product_id", "partner")
    partners = partners.withColumn("tile", pmod(xxhash64("partner"), n_tiles)).drop(
        "size"
    )
    replicated = probes.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    return replicated.join(partners, ["order_id", "tile"])


def _with_held_out_overlap(
    candidates: DataFrame, members: DataFrame, wide: int
) -> DataFrame:
    """Add `times_held`, the count of `held` baskets containing `partner`. Rows must be distinct."""
    has_held_out = size("held") > 0
    wide_members = members.filter(col("size") > wide).select(
        "order_id", col("product_id").alias("partner"), lit(True).alias("found")
    )
    overlaps = (
        candidates.filter(has_held_out)
        .withColumn("order_id", explode("held"))
        .join(wide_members, ["order_id", "partner"], "left")
        .groupBy(candidates.columns)
        .agg(count("found").alias("times_held"))
    )
    return overlaps.unionByName(
        candidates.filter(~has_held_out).withColumn("times_held", lit(0))
    )
