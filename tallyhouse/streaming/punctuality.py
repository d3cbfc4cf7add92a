"""Streaming on-time delivery rate over a 7-day sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import hours, is_on_time, parse_time
from tallyhouse.operators.cleaning import has_delivered_status
from tallyhouse.reports.delivery import is_below_target
from tallyhouse.sources.tables import ORDER_UPDATES, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import append_to, write_foreach_batch

ON_TIME_WINDOWS = Table(
    "on_time_windows",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "deliveries": "bigint",
        "on_time_count": "bigint",
        "below_target": "boolean",
    },
)
LATE_REPORTS = Table("late_delivery_reports", ORDER_UPDATES.types)


def watch_on_time_rate(
    updates: DataFrame, warehouse: Warehouse, reporting_hours: int = 72
) -> list[DataStreamWriter]:
    """Maintain `ON_TIME_WINDOWS`: 7-day windows starting each midnight, flagged if below target.

    Delivery updates received more than `reporting_hours` after the change go to `LATE_REPORTS`
    instead. Each update is counted exactly once, even if its file arrives late or out of order.
    """
    deliveries = updates.filter(has_delivered_status())
    is_within_cutoff = col("received_at") <= col("changed_at") + hours(reporting_hours)
    on_time = is_on_time(
        parse_time("order_delivered_customer_date"),
        parse_time("order_estimated_delivery_date"),
    )
    accepted_reports = deliveries.filter(is_within_cutoff).select(
        "update_id", "changed_at", on_time.alias("on_time")
    )
    windowed_counts = (
        accepted_reports.dropDuplicates(["update_id"])
        .groupBy(window("changed_at", "7 days", "1 day"))
        .agg(count("*").alias("deliveries"), count_if("on_time").alias("on_time_count"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "deliveries",
            "on_time_count",
            is_below_target(col("on_time_count"), col("deliveries")).alias(
                "below_target"
            ),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.replace(ON_TIME_WINDOWS, batch_df)

    late_reports = deliveries.filter(~is_within_cutoff).dropDuplicates(["update_id"])
    return [
        write_foreach_batch(
            windowed_counts, warehouse, ON_TIME_WINDOWS, "complete", process_batch
        ),
        append_to(late_reports, warehouse, LATE_REPORTS),
    ]
