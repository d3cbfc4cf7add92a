"""Streaming jobs for review ingestion and support alerts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import days, parse_time
from tallyhouse.operators.cleaning import (
    has_delivered_status,
    has_poor_score,
    has_valid_score,
)
from tallyhouse.session import SHUFFLE_PARTITIONS
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.review_drops import parse_review_files
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import append_to

LIVE_REVIEWS = Table(
    "live_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "double",
        "review_creation_date": "string",
    },
)
REJECTED_RECORDS = Table(
    "refused_review_records",
    {
        "file_id": "bigint",
        "record_number": "int",
        "record": "string",
        "reason": "string",
    },
)
SUPPORT_ALERTS = Table(
    "support_alerts",
    {
        "order_id": "string",
        "review_id": "string",
        "review_score": "double",
        "delivered_at": "timestamp_ntz",
        "reviewed_at": "timestamp_ntz",
    },
)
ALERT_SALT_BUCKETS = Table("support_alert_lanes", {"lanes": "int"})


def ingest_reviews(files: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Parse incoming review files and append deduplicated valid records to `LIVE_REVIEWS`.

    Records with too many fields or an invalid score go to `REJECTED_RECORDS`.
    """
    rejection_reason = when(col("has_extra_fields"), "too_many_fields").when(
        ~has_valid_score().eqNullSafe(True), "invalid_score"
    )
    records = parse_review_files(files).withColumn("reason", rejection_reason)
    valid_records = records.filter(isnull("reason")).select(LIVE_REVIEWS.columns)
    return [
        append_to(valid_records.dropDuplicates(), warehouse, LIVE_REVIEWS),
        append_to(records.filter(isnotnull("reason")), warehouse, REJECTED_RECORDS),
    ]


def alert_on_poor_reviews(
    orders: DataFrame, reviews: DataFrame, warehouse: Warehouse, within_days: int = 14
) -> list[DataStreamWriter]:
    """Append one alert to `SUPPORT_ALERTS` for each poor review of a late delivery.

    A review qualifies if created between the estimated delivery date and `within_days` after
    delivery. Either stream may arrive first or arbitrarily late, so both are filtered and
    deduplicated before entering the join state. The join key is salted to mitigate skew from
    orders with many reviews.
    """
    num_salt_buckets = _get_alert_salt_buckets(warehouse)
    late_deliveries = (
        orders.filter(has_delivered_status() & isnotnull("order_id"))
        .select(
            "order_id",
            parse_time("order_delivered_customer_date").alias("delivered_at"),
            parse_time("order_estimated_delivery_date").alias("estimated_at"),
        )
        .filter(col("delivered_at") > col("estimated_at"))
        .dropDuplicates()
        .withColumn("lane", explode(sequence(lit(0), lit(num_salt_buckets - 1))))
    )
    reviewed_at = parse_time("review_creation_date").alias("reviewed_at")
    poor_reviews = (
        reviews.filter(has_poor_score())
        .select("order_id", "review_id", "review_score", reviewed_at)
        .dropna(subset=["order_id", "reviewed_at"])
        .dropDuplicates()
        .withColumn(
            "lane", pmod(F.hash("review_id", "reviewed_at"), lit(num_salt_buckets))
        )
    )
    review_cutoff = col("delivered_at") + days(within_days)
    alerts = (
        late_deliveries.join(poor_reviews, ["order_id", "lane"])
        .filter(col("reviewed_at").between(col("estimated_at"), review_cutoff))
        .dropDuplicates(SUPPORT_ALERTS.columns)
    )
    return [append_to(alerts, warehouse, SUPPORT_ALERTS)]


def _get_alert_salt_buckets(warehouse: Warehouse) -> int:
    """Return the salt bucket count, persisted on the first run because join state depends on it.

    Every late order is replicated to each bucket, so the count scales only with the square root
    of the number of shuffle partitions.
    """
    if not warehouse.has(ALERT_SALT_BUCKETS):
        num_salt_buckets = 2 * math.isqrt(
            int(warehouse.spark.conf.get(SHUFFLE_PARTITIONS))
        )
        warehouse.replace(
            ALERT_SALT_BUCKETS,
            create_small_df(
                warehouse.spark, [(num_salt_buckets,)], ALERT_SALT_BUCKETS.schema
            ),
        )
    return warehouse.read(ALERT_SALT_BUCKETS).first().lanes
