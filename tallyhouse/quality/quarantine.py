"""Quarantine every raw row dropped by cleaning or the rollups, with its rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.cleaning import has_valid_score
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.tables import ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS, Table
from tallyhouse.sources.warehouse import Warehouse


def get_rejection_reasons() -> dict[Table, Column]:
    """Map each table to an expression giving a row's first failed rule, or null if it is valid."""
    raw_purchase_time = col("order_purchase_timestamp")
    return {
        ORDERS: (
            when(raw_purchase_time.isNull(), "missing_purchase_time").when(
                parse_time(raw_purchase_time).isNull(), "bad_purchase_time"
            )
        ),
        ORDER_ITEMS: (
            when(nan_to_null("price").isNull(), "missing_price")
            .when(nan_to_null("freight_value").isNull(), "missing_freight")
            .when(col("price") <= 0, "nonpositive_price")
        ),
        REVIEWS: (
            when(nan_to_null("review_score").isNull(), "missing_score")
            .when(~has_valid_score(), "score_out_of_range")
            .when(isnull("order_id"), "missing_order_id")
        ),
        PAYMENTS: when(isnull("order_id"), "missing_order_id"),
    }


def get_quarantine_table(table: Table) -> Table:
    """Return the table that holds the rejected rows of `table`, with all their columns."""
    return Table(f"rejected_{table.name}", {**table.types, "reason": "string"})


def quarantine_rejects(source: Warehouse, target: Warehouse) -> DataFrame:
    """Overwrite the quarantine tables in `target` and return each row's table, order and reason."""
    reasons = get_rejection_reasons()

    def write_rejects(table: Table) -> DataFrame:
        quarantine_table = get_quarantine_table(table)
        flagged_rows = source.read(table).withColumn("reason", reasons[table])
        target.replace(quarantine_table, flagged_rows.filter(isnotnull("reason")))
        table_name = lit(table.name).alias("table_name")
        return target.read(quarantine_table).select(table_name, "order_id", "reason")

    return union_all(run_concurrently(source.spark, write_rejects, reasons))
