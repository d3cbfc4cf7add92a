"""Aggregate tables with many rows per key to one row per key.

All are plain aggregations, so hot keys are partially aggregated before the shuffle, and they work
on both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.numbers import nan_to_null, round_half_even, sum_money
from tallyhouse.operators.cleaning import clean_reviews
from tallyhouse.sources.tables import ORDERS


def payment_rollup(payments: DataFrame, *further_measures: Column) -> DataFrame:
    """Return each order's first non-null payment type in file order, max installments and total."""
    payment_type_position = when(isnotnull("payment_type"), col("src_pos"))
    return (
        payments.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            min_by("payment_type", payment_type_position).alias("payment_type"),
            F.max("payment_installments").alias("payment_installments"),
            coalesce(sum_money(nan_to_null("payment_value")), lit(0.0)).alias(
                "total_payment"
            ),
            *further_measures,
        )
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Return the mean of each order's valid review scores, rounded to one decimal place."""
    return (
        clean_reviews(reviews)
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(round_half_even(avg("review_score"), 1).alias("review_score"))
    )


def get_min_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the minimum value per non-null key, e.g. one state for a customer with two addresses."""
    return df.filter(isnotnull(key)).groupBy(key).agg(F.min(column).alias(column))


def update_version() -> Column:
    """Return a sort key that orders updates by change time, breaking ties by update id."""
    return struct("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per `order_id`: the order columns, `changed_at` and `update_id`."""
    value_columns = [name for name in ORDERS.columns if name != "order_id"]
    latest = max_by(struct(*value_columns, "changed_at", "update_id"), update_version())
    return (
        updates.groupBy("order_id")
        .agg(latest.alias("newest"))
        .select("order_id", "newest.*")
    )
