"""Reconcile every raw order item with reported revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import nan_to_null, sum_to_cent, to_usd
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.cleaning import (
    has_delivered_status,
    is_valid_item,
    with_translation,
)
from tallyhouse.operators.facts import FactInputs
from tallyhouse.operators.joins import null_safe_join


def revenue_audit(inputs: FactInputs) -> DataFrame:
    """Return the count and value of raw items and their delivered fact rows per `outcome`.

    Each item is classified as invalid, missing its order, missing a purchase timestamp, not
    delivered, counted once, or multiplied by duplicate orders, customers, products or translations.
    Join fan-out is the product of the per-key match counts, so the fact rows are never built.
    """
    has_purchase_time = parse_time("order_purchase_timestamp").isNotNull()
    orders = (
        _with_match_counts(inputs.orders, inputs.customers, "customer_id")
        .groupBy("order_id")
        .agg(
            bool_or(has_purchase_time).alias("is_dated"),
            F.sum(
                when(has_purchase_time & has_delivered_status(), _left_join_fanout())
            ).alias("order_rows"),
        )
    )
    products = with_translation(inputs.products, inputs.translation)
    items = _with_match_counts(inputs.items, products, "product_id")

    fact_row_count = zeroifnull(
        when(is_valid_item(), col("order_rows") * _left_join_fanout())
    )
    outcome = (
        when(~is_valid_item().eqNullSafe(True), "invalid_item")
        .when(isnull("is_dated"), "no_order")
        .when(~col("is_dated"), "no_purchase_time")
        .when(fact_row_count == 0, "not_delivered")
        .when(fact_row_count == 1, "counted_once")
        .otherwise("multiplied")
    )
    item_value = zeroifnull(nan_to_null("price")) + zeroifnull(
        nan_to_null("freight_value")
    )
    return (
        null_safe_join(items, orders, "order_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("item_rows"),
            sum_to_cent(item_value).alias("raw_brl"),
            F.sum(fact_row_count).alias("fact_rows"),
            sum_to_cent(fact_row_count * item_value).alias("reported_brl"),
            sum_to_cent(fact_row_count * to_usd(item_value, inputs.rate)).alias(
                "reported_usd"
            ),
        )
    )


def _with_match_counts(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    match_counts = lookup_df.groupBy(join_key).agg(count("*").alias("listings"))
    return null_safe_join(df, match_counts, join_key, "left")


def _left_join_fanout() -> Column:
    """Return a left join's output row count per input row, which is 1 for an unmatched key."""
    return coalesce("listings", lit(1))
