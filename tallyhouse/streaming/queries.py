"""Queries that replay each streaming job over a data directory and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.warehouse import BATCH_ID_COLUMN, Warehouse
from tallyhouse.streaming import orders, punctuality, reviews
from tallyhouse.streaming.jobs import JOBS
from tallyhouse.streaming.replay import replay


def _replay_job(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    return replay(Warehouse(spark, data_dir), JOBS[job])


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review files as they arrive, validating and deduplicating their records."""
    return _replay_job(spark, data_dir, "review_ingest").read(reviews.LIVE_REVIEWS)


def stream_master_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders as they arrive and append them to a stored fact table."""
    return (
        _replay_job(spark, data_dir, "fact_append")
        .read(orders.LIVE_FACTS)
        .drop(BATCH_ID_COLUMN)
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly revenue as orders are delivered, corrected and cancelled."""
    report = _replay_job(spark, data_dir, "monthly_revenue").read(
        orders.LIVE_MONTHLY_REVENUE
    )
    return report.orderBy("order_year", "order_month")


def stream_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each order's payment rollup as payment lines arrive."""
    rollup = _replay_job(spark, data_dir, "payment_rollup").read(orders.LIVE_PAYMENTS)
    return rollup.drop(*orders.LIVE_PAYMENTS.partition_by)


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's status from a feed with duplicate and out-of-order updates."""
    status = _replay_job(spark, data_dir, "order_status").read(orders.LIVE_STATUS)
    return status.drop(*orders.LIVE_STATUS.partition_by)


def stream_on_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the on-time rate of reported deliveries over a 7-day sliding window."""
    return _replay_job(spark, data_dir, "on_time_windows").read(
        punctuality.ON_TIME_WINDOWS
    )


def stream_delivery_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert support when a poor review follows a late delivery."""
    return _replay_job(spark, data_dir, "support_alerts").read(reviews.SUPPORT_ALERTS)


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track open orders that are past their estimated delivery date."""
    return _replay_job(spark, data_dir, "overdue_orders").read(orders.OVERDUE_ORDERS)
