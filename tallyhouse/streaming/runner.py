"""Sinks and query startup helpers shared by the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.scratch import materialize
from tallyhouse.session import SHUFFLE_PARTITIONS, temporary_settings
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

# Most jobs accept arbitrarily late data, so they retain state for every key. RocksDB stores that
# state on disk and checkpoints only the changes from each micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job's output waits for a watermark, so no-data micro-batches would emit nothing.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Maximum input per micro-batch, so that a backlog is processed in checkpointed increments.
MAX_BATCH_BYTES = 16 * 1024**3
_BATCH_SETTING_NAMES = ("spark.sql.adaptive.enabled", SHUFFLE_PARTITIONS)


def read_feed(spark: SparkSession, feed_dir: str, table: Table) -> DataFrame:
    """Read the Parquet files arriving in `feed_dir` as a stream with the table's schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(feed_dir)


def append_to(df: DataFrame, warehouse: Warehouse, table: Table) -> DataStreamWriter:
    """Append every row to the table exactly once, using Spark's file sink."""
    writer = _create_stream_writer(df.select(table.columns), warehouse, table)
    return writer.format("parquet").option("path", warehouse.path(table))


def write_foreach_batch(
    df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    output_mode: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Update a table by passing each micro-batch to `batch_handler`, which must be idempotent.

    Each micro-batch is materialized first. Spark disables adaptive query execution in stateful
    streams, so the session's batch settings are restored while the handler runs.
    """
    batch_settings = {
        name: warehouse.spark.conf.get(name) for name in _BATCH_SETTING_NAMES
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        with temporary_settings(batch_df.sparkSession, batch_settings):
            batch_handler(batch_df, batch_id)

    return (
        _create_stream_writer(df, warehouse, table)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )


def upsert_to(
    df: DataFrame, warehouse: Warehouse, table: Table, merge_key: str
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation into the table."""
    return write_foreach_batch(
        df,
        warehouse,
        table,
        "update",
        lambda batch_df, _: warehouse.merge(table, batch_df, [merge_key]),
    )


def _create_stream_writer(
    df: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    checkpoint_dir = f"{warehouse.root}/stream_progress/{table.name}"
    return df.writeStream.option("checkpointLocation", checkpoint_dir)


def start(
    spark: SparkSession, writers: Sequence[DataStreamWriter], **trigger: str | bool
) -> list[StreamingQuery]:
    """Start a job with a trigger such as `processingTime="1 minute"`."""
    with temporary_settings(spark, STATE_SETTINGS):
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in writers
        ]


def run_available_now(spark: SparkSession, writers: Sequence[DataStreamWriter]) -> None:
    """Run a job until it has processed all currently available input, then stop it."""
    queries = start(spark, writers, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
