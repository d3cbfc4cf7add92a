"""Approximate reports built from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    substring_index,
)

from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.cleaning import clean_order_items
from tallyhouse.operators.facts import filter_delivered
from tallyhouse.sources.tables import Table

MONTHLY_SKETCHES = Table(
    "category_month_sketches",
    {
        "category": "string",
        "order_yearmonth": "string",
        "fact_rows": "bigint",
        "orders": "binary",
        "customers": "binary",
    },
)


def build_monthly_sketches(facts: DataFrame) -> DataFrame:
    """Build `MONTHLY_SKETCHES` rows for delivered orders and customers by category and month."""
    return (
        filter_delivered(facts)
        .groupBy(col("category_en").alias("category"), "order_yearmonth")
        .agg(
            count("*").alias("fact_rows"),
            distinct_sketch(col("order_id")).alias("orders"),
            distinct_sketch(col("customer_id")).alias("customers"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers by category and period (month, year and 'all')."""
    periods = array(
        "order_yearmonth", substring_index("order_yearmonth", "-", 1), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_price_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate delivered item price quantiles per category, with ranks within `rank_error`."""
    percentiles = (25, 50, 75, 99)
    quantiles = percentile_approx(
        "price_usd", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        filter_delivered(facts)
        .filter(isnotnull("price_usd"))
        .groupBy(col("category_en").alias("category"))
        .agg(
            count("*").alias("item_count"),
            F.min("price_usd").alias("min_usd"),
            *(quantiles[i].alias(f"p{p}_usd") for i, p in enumerate(percentiles)),
            F.max("price_usd").alias("max_usd"),
        )
    )


def estimate_best_sellers(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find products with at least `min_share` of all units using a one-pass frequent-items sketch.

    The sketch's count error is less than a quarter of `min_share`. A threshold of three quarters
    of `min_share` therefore returns every such product and none below half of `min_share`.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    top_products = call_function(
        "approx_top_k", "product_id", lit(k), lit(max_items_tracked)
    )
    return (
        clean_order_items(items)
        .filter(isnotnull("product_id"))
        .agg(top_products.alias("leaders"), count("*").alias("total_units"))
        .select(inline("leaders").alias("product_id", "approx_units"), "total_units")
        .filter(col("approx_units") >= 0.75 * min_share * col("total_units"))
    )
