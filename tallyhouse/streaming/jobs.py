"""Registry of streaming jobs, wired to the landing directories of their input feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.inputs import load_fact_inputs
from tallyhouse.sources.review_drops import read_review_files
from tallyhouse.sources.tables import (
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    REVIEW_FILES,
    REVIEWS,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import orders, punctuality, reviews
from tallyhouse.streaming.runner import read_feed


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's builder function, input feeds and whether it also needs the raw tables."""

    define: Callable[..., list[DataStreamWriter]]
    feeds: tuple[Table, ...]
    derives_facts: bool = False

    def writers(
        self, landing_dir: str, raw: Warehouse, target: Warehouse
    ) -> list[DataStreamWriter]:
        """Build the writers for `target`, reading each feed from `<landing_dir>/<table>`."""
        streams = [
            _open_stream(target.spark, f"{landing_dir}/{feed.name}", feed)
            for feed in self.feeds
        ]
        static_inputs = [load_fact_inputs(raw)] if self.derives_facts else []
        return self.define(*streams, target, *static_inputs)


JOBS = {
    "review_ingest": StreamJob(reviews.ingest_reviews, (REVIEW_FILES,)),
    "fact_append": StreamJob(orders.append_facts, (ORDERS,), derives_facts=True),
    "monthly_revenue": StreamJob(
        orders.track_revenue, (ORDER_UPDATES,), derives_facts=True
    ),
    "payment_rollup": StreamJob(orders.track_payments, (PAYMENTS,)),
    "order_status": StreamJob(orders.track_status, (ORDER_UPDATES,)),
    "on_time_windows": StreamJob(punctuality.watch_on_time_rate, (ORDER_UPDATES,)),
    "support_alerts": StreamJob(reviews.alert_on_poor_reviews, (ORDERS, REVIEWS)),
    "overdue_orders": StreamJob(orders.track_overdue, (ORDER_UPDATES,)),
}


def _open_stream(spark: SparkSession, input_dir: str, feed: Table) -> DataFrame:
    """Read a feed as a stream: raw CSV for review files, Parquet for all other feeds."""
    if feed is REVIEW_FILES:
        return read_review_files(spark, input_dir, streaming=True)
    return read_feed(spark, input_dir, feed)
