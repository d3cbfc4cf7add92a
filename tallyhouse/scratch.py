"""Scratch storage in the cluster's shared directory, set by `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import temporary_settings
from tallyhouse.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_ITERATION_SETTINGS = {
    # A step's shuffle files are unused once its table is written, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only local sessions may leave it unset. They use a temporary directory deleted at process exit.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage. The result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a scratch Parquet table and reads it back.

    Unlike checkpoints, these tables are compressed, support column pruning and provide size
    statistics for join planning. They are deleted on exit, so `materialize` anything needed later.
    """
    scratch_dir = new_scratch_path(spark, "tables")

    def materialize_as_parquet(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with temporary_settings(spark, _ITERATION_SETTINGS):
            rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize_as_parquet
    finally:
        filesystem.remove(spark, scratch_dir)
