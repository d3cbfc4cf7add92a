"""Detect rows that pass cleaning but are inconsistent with other rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when, zeroifnull

from tallyhouse.functions.numbers import to_cents
from tallyhouse.operators import quantiles
from tallyhouse.operators.cleaning import (
    clean_order_items,
    clean_orders,
    has_delivered_status,
)
from tallyhouse.operators.joins import attach
from tallyhouse.operators.rollups import payment_rollup
from tallyhouse.sources.tables import ORDER_TIMESTAMP_COLUMNS


def payment_reconciliation(summary: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders whose payments don't match their item totals, and orphaned payments."""
    amounts_due = summary.select("order_id", to_cents("value_brl").alias("due"))
    amounts_paid = payment_rollup(payments).select(
        "order_id", to_cents("total_payment").alias("paid")
    )
    difference = zeroifnull("paid") - zeroifnull("due")
    finding = (
        when(isnull("due"), "no_order")
        .when(isnull("paid"), "no_payment")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return (
        amounts_due.join(amounts_paid, "order_id", "full")
        .select(
            "order_id",
            (col("due") / 100).alias("due_brl"),
            (col("paid") / 100).alias("paid_brl"),
            (difference / 100).alias("difference_brl"),
            finding.alias("finding"),
        )
        .filter(isnotnull("finding"))
    )


def find_timeline_anomalies(orders: DataFrame) -> DataFrame:
    """Return one row per order and failed timestamp or status consistency check."""
    purchased_at, approved_at, shipped_at, delivered_at, estimated_at = map(
        col, ORDER_TIMESTAMP_COLUMNS
    )
    anomaly_conditions = {
        "approved_before_purchase": approved_at < purchased_at,
        "shipped_before_approval": shipped_at < approved_at,
        "delivered_before_shipping": delivered_at < shipped_at,
        "delivered_before_purchase": delivered_at < purchased_at,
        "estimate_before_purchase": estimated_at < purchased_at,
        "delivered_without_time": has_delivered_status() & delivered_at.isNull(),
        "time_without_delivered": ~has_delivered_status() & delivered_at.isNotNull(),
    }
    return (
        clean_orders(orders)
        .filter(isnotnull("order_id"))
        .withColumns(anomaly_conditions)
        .unpivot("order_id", list(anomaly_conditions), "fault", "found")
        .filter("found")
        .select("order_id", "fault")
        .distinct()
    )


def price_outliers(
    items: DataFrame, factor: float = 5, min_units: int = 5
) -> DataFrame:
    """Find items priced more than `factor` times above or below their product's exact median."""
    sales = clean_order_items(items).filter(isnotnull("product_id"))
    price_stats = (
        quantiles.compute_cumulative_counts(sales, ["product_id"], "price")
        .groupBy("product_id")
        .agg(
            quantiles.median().alias("median_price"),
            quantiles.value_count().alias("units"),
            quantiles.percentile(0).alias("lowest"),
            quantiles.percentile(100).alias("highest"),
        )
    )

    def is_outlier(price_col: str) -> Column:
        ratio = col(price_col) / col("median_price")
        return (ratio > factor) | (ratio < 1 / factor)

    # Only the few products that have an outlier are joined back to the items.
    outlier_products = price_stats.filter(col("units") >= min_units).filter(
        is_outlier("lowest") | is_outlier("highest")
    )
    return (
        attach(sales, outlier_products, "product_id", how="inner")
        .filter(is_outlier("price"))
        .select("order_id", "order_item_id", "product_id", "price", "median_price")
        .withColumn("price_ratio", col("price") / col("median_price"))
    )
