"""Market basket analysis: product pairs, frequent category sets, product families and PageRank."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    lit,
    size,
    sort_array,
)

from tallyhouse.operators.baskets import (
    basket_members,
    encode_basket_ids,
    count_partners,
    find_frequent_pairs,
    find_strong_links,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.facts import filter_known_category
from tallyhouse.operators.joins import attach
from tallyhouse.operators.solver import solve_pooled_system
from tallyhouse.scratch import materialize
from tallyhouse.sources.literals import create_small_df

_CATEGORY_SET_SCHEMA = (
    "categories string, set_size int, order_count bigint, support double"
)


def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    basket_items = materialize(basket_members(items))
    basket_count = basket_items.select(
        count_distinct("order_id").cast("double")
    ).scalar()
    lift = (
        col("pair_orders")
        * basket_count
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return find_frequent_pairs(basket_items, min_orders).withColumn("lift", lift)


def cluster_product_families(
    items: DataFrame, min_orders: int = 2, min_pct: int = 5
) -> DataFrame:
    """Find connected components of the co-purchase graph, labeled by their smallest product id.

    An edge requires at least `min_orders` shared orders that make up at least `min_pct` percent
    of each product's orders, so a best seller doesn't connect the whole catalog.
    """
    edges = find_strong_links(materialize(basket_members(items)), min_orders, min_pct)
    families = connected_components(edges).toDF("product_id", "family_id")
    family_sizes = families.groupBy("family_id").agg(count("*").alias("family_size"))
    return attach(families, family_sizes, "family_id").select(
        "product_id", "family_id", "family_size"
    )


def compute_product_pagerank(
    items: DataFrame, damping: float = 0.85, relative_error: float = 0.0009
) -> DataFrame:
    """Compute the weighted PageRank of products in the co-purchase graph, scaled to a mean of 1.

    The graph is never built: rank propagates from products to their baskets and back. The system
    is symmetric when expressed as score per unit of weight. If every residual is within
    `relative_error` times its constant term, each score's relative error has the same bound.
    """
    basket_items, product_id_map = encode_basket_ids(materialize(basket_members(items)))
    node = col("product_id").alias("node")
    weighted_degree = F.sum(col("size") - 1)
    equations = basket_items.groupBy(node).agg(
        weighted_degree.alias("total_weight"),
        # Basket sums include the product's own contribution; the second term cancels it out.
        (weighted_degree + damping * count("*")).alias("own"),
        lit(1 - damping).alias("target"),
        lit(relative_error * (1 - damping)).alias("tolerance"),
    )
    links = basket_items.select(
        node, col("order_id").alias("pool"), lit(damping**0.5).alias("weight")
    )
    scores = solve_pooled_system(equations, links).select(
        col("node").alias("product_id"),
        (col("value") * col("total_weight")).alias("score"),
    )
    scored_products = count_partners(basket_items).join(scores, "product_id")
    return product_id_map.join(
        scored_products.withColumnRenamed("product_id", "number"), "number"
    ).drop("number")


def frequent_category_sets(
    items: DataFrame,
    catalog: DataFrame,
    min_support: float = 0.002,
    min_orders: int = 5,
) -> DataFrame:
    """Find all category itemsets that meet both `min_support` and `min_orders`."""
    product_categories = filter_known_category(catalog).select(
        "product_id", "category_en"
    )
    baskets = materialize(
        items.filter(isnotnull("order_id"))
        .join(product_categories, "product_id")
        .groupBy("order_id")
        .agg(collect_set("category_en").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * basket_count), 1)
    if min_count > basket_count:
        return create_small_df(items.sparkSession, [], _CATEGORY_SET_SCHEMA)
    # FPGrowth uses ceil(minSupport * basket_count); subtracting 0.5 makes that exactly min_count.
    model = FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets)
    return model.freqItemsets.select(
        array_join(sort_array("items"), " | ").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / basket_count).alias("support"),
    )
