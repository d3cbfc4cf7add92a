"""Backfill a streaming job by replaying stored tables through it."""

import math
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.times import month_key, parse_time
from tallyhouse.operators.batches import split_into_ordered_batches
from tallyhouse.session import SHUFFLE_PARTITIONS, temporary_settings
from tallyhouse.sources import filesystem
from tallyhouse.sources.review_drops import SMALL_FILE_SETTINGS, write_review_files
from tallyhouse.sources.tables import ORDERS, PAYMENTS, REVIEW_FILES, REVIEWS, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import StreamJob
from tallyhouse.streaming.runner import run_available_now

_INPUT_BYTES_PER_STATE_PARTITION = 8 * 1024 * 1024


def replay(source: Warehouse, job: StreamJob, num_batches: int = 3) -> Warehouse:
    """Run a job over the full, unmodified tables of `source` and return the output warehouse.

    To simulate scheduled runs, the job starts after each batch lands and stops once caught up.
    """
    target = Warehouse.scratch(source.spark)
    landing_dir = f"{target.root}/landing"
    batches_per_feed = [
        split_into_ordered_batches(
            source.read(feed), _arrival_sort_key(feed), num_batches
        )
        for feed in job.feeds
    ]
    settings = {
        SHUFFLE_PARTITIONS: str(_get_num_state_partitions(source, job)),
        **SMALL_FILE_SETTINGS,
    }
    for current_batches in zip_longest(*batches_per_feed):
        for feed, batch_df in zip(job.feeds, current_batches, strict=True):
            if batch_df is not None:
                _write_landing_batch(batch_df, feed, f"{landing_dir}/{feed.name}")
        writers = job.writers(landing_dir, source, target)
        with temporary_settings(source.spark, settings):
            run_available_now(source.spark, writers)
    return target


def _arrival_sort_key(feed: Table) -> Column:
    """Return a sort key that approximates the arrival order of the feed's rows."""
    if feed is ORDERS:
        return month_key(parse_time("order_purchase_timestamp"))
    if feed is REVIEWS:
        return month_key(parse_time("review_creation_date"))
    return col("src_pos" if feed is PAYMENTS else "received_at")


def _write_landing_batch(batch_df: DataFrame, feed: Table, feed_dir: str) -> None:
    if feed is REVIEW_FILES:
        write_review_files(batch_df, feed_dir)
    else:
        batch_df.write.mode("append").parquet(feed_dir)


def _get_num_state_partitions(source: Warehouse, job: StreamJob) -> int:
    """Scale the partition count to the input size, as Spark never coalesces state partitions."""
    input_bytes = sum(
        filesystem.size(source.spark, source.path(feed)) for feed in job.feeds
    )
    target_partitions = max(
        2, math.ceil(input_bytes / _INPUT_BYTES_PER_STATE_PARTITION)
    )
    return min(target_partitions, int(source.spark.conf.get(SHUFFLE_PARTITIONS)))
