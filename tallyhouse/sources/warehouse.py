"""A directory of plain Parquet tables. Only Spark save modes write and delete their data files."""

import logging
import math
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    spark_partition_id,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import Sieve
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import temporary_settings
from tallyhouse.sources import filesystem
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

BATCH_ID_COLUMN = "batch_id"
# Spark can only overwrite whole directories, so each partition is split into `part=<number>`
# subpartitions ("parts") of one or a few files, which a merge can replace independently.
PART_COLUMN = "part"
# New rows are added to a partition's latest part as long as it stays within this row limit.
ROWS_PER_PART = 500_000
# Files below this size are compacted when their part receives new rows. No other file is shuffled.
SMALL_FILE_BYTES = 1024 * 1024
# Keep splits small: each task sorts its rows, which take several times their disk size in memory.
_REWRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
# Up to this many keys are pushed down to the Parquet reader so it can skip non-matching pages.
_SMALL_KEY_SET_THRESHOLD = 100
# Marks a staged write as complete. Its single row is a `_CommitManifest`.
_PENDING_COMMIT = Table(
    "pending",
    {"files": "array<string>", "emptied": "array<string>", "schema": "string"},
)

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class MissingTableError(LookupError):
    """Raised when a required table is missing or only partially written."""


class _MergePlan(NamedTuple):
    """New-row assignments (partition, first part, part count) and directories to rewrite or empty."""

    places: list[tuple[str, int, int]]
    rewritten: list[str]
    emptied: list[str]


class _CommitManifest(NamedTuple):
    """Relative paths of the staged files and the directories to empty, plus the table schema."""

    files: list[str]
    emptied: list[str]
    schema: str


class Warehouse:
    """Tables stored at `<root>/<name>.parquet`, each a Parquet file or directory.

    Assumes a single writer per table. Tables tolerate task failures, as well as application
    failure during a merge. Partition values must be numeric.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists and is fully written."""
        return filesystem.is_complete(self.spark, self.path(table))

    def require(self, table: Table) -> None:
        """Raise `MissingTableError` if the table is missing or incomplete."""
        if not self.has(table):
            raise MissingTableError(
                f"table {table.name} is missing or unfinished in {self.root}"
            )

    def as_stored(self, table: Table) -> Table:
        """Return the table definition extended with any extra columns found in its files."""
        self.require(table)
        if not filesystem.has_data(self.spark, self.path(table)):
            return table
        stored_df = self.spark.read.parquet(self.path(table)).drop(
            *_get_partition_columns(table)
        )
        return replace(
            table, types={**table.types, **dict(stored_df.dtypes), **table.types}
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table using its declared schema."""
        rows = self._scan(table)
        return table.conform(rows) if table.partition_by else rows

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read an optional table, or log a warning and return an empty DataFrame if it is missing."""
        try:
            return self.read(table)
        except MissingTableError as error:
            log.warning("%s; treating it as empty", error)
            return create_small_df(self.spark, [], table.schema)

    def read_for_update(self, table: Table) -> DataFrame:
        """Read the table after completing any pending commit from an interrupted run."""
        self._recover(table)
        return self.read(table)

    def replace(
        self, table: Table, rows: DataFrame, derive_columns: Transform = _identity
    ) -> None:
        """Overwrite the entire table with `rows`.

        `derive_columns` runs after repartitioning, so the columns it recomputes are not shuffled.
        """
        rows = _repartition_for_write(table, rows)
        if PART_COLUMN in _get_partition_columns(table):
            rows = _sort_within_files(
                table, rows.withColumn(PART_COLUMN, spark_partition_id())
            )
        self._overwrite(table, derive_columns(rows), "static")

    def clear(self, table: Table) -> None:
        """Truncate the table if it exists."""
        if self.has(table):
            self.replace(table, create_small_df(self.spark, [], table.schema))

    def append_batch(
        self,
        table: Table,
        rows: DataFrame,
        batch_id: int,
        derive_columns: Transform = _identity,
    ) -> None:
        """Idempotently append a micro-batch to a table partitioned by batch ID.

        See `replace` for `derive_columns`.
        """
        if BATCH_ID_COLUMN not in table.partition_by:
            raise ValueError(
                f"table {table.name} is not partitioned by {BATCH_ID_COLUMN}"
            )
        rows = rows.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        mode = "dynamic" if self.has(table) else "static"
        self._overwrite(
            table, derive_columns(_repartition_for_write(table, rows)), mode
        )

    def rewrite(self, table: Table, transform: Transform) -> None:
        """Apply `transform` to the table and overwrite only the partitions it returns.

        It must select whole partitions, keep all input columns and not move rows across partitions.
        """
        self._recover(table)
        self._swap_in(table, transform(self._scan(table)), emptied=[])

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        changed: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` by `key`, rewriting only the affected parts.

        `changed` lists the keys to replace and defaults to the keys in `rows`. Listed keys with no
        new rows are deleted, and key matching is null-safe. Both DataFrames are read several times,
        so they should be materialized. The merge is idempotent.
        """
        key_columns = [col(name).cast(table.types[name]) for name in key]
        keys = (rows if changed is None else changed).select(key_columns)
        rows = table.conform(rows)
        if not self.has(table):
            self.replace(table, rows)
            return
        self._recover(table)
        if not (
            key_sample := [row[0] for row in keys.head(_SMALL_KEY_SET_THRESHOLD + 1)]
        ):
            return
        target_df = candidate_df = self._scan(table)
        if len(key_sample) <= _SMALL_KEY_SET_THRESHOLD and None not in key_sample:
            candidate_df = target_df.filter(col(key[0]).isin(key_sample))
        key_filter = Sieve.of(keys)

        plan = _plan_merge(table, target_df, key_filter.matching(candidate_df), rows)
        if plan.places or plan.rewritten:
            self._swap_in(
                table,
                _build_merged_rows(table, target_df, key_filter, rows, plan),
                plan.emptied,
            )
            log.info("%s: rewrote %d parts", table.name, len(plan.rewritten))

    def _swap_in(
        self, table: Table, parts_df: DataFrame, emptied: Sequence[str]
    ) -> None:
        """Replace whole parts, staging them first so an interrupted commit can be retried."""
        if PART_COLUMN not in _get_partition_columns(table):
            raise ValueError(f"table {table.name} is not partitioned for merges")
        staging = self._staging(table)
        staging_table = _get_staging_table(table)
        with temporary_settings(self.spark, _REWRITE_SETTINGS):
            staging._overwrite(
                staging_table,
                _sort_within_files(table, staging_table.conform(parts_df)),
                "static",
            )
        files = filesystem.list_data_files(self.spark, staging.path(staging_table))
        manifest = _CommitManifest(list(files), list(emptied), table.schema)
        staging.replace(
            _PENDING_COMMIT,
            create_small_df(self.spark, [manifest], _PENDING_COMMIT.schema),
        )
        self._publish_staged(table, manifest)
        filesystem.remove(self.spark, staging.path(_PENDING_COMMIT))
        filesystem.remove(self.spark, staging.path(staging_table))

    def _recover(self, table: Table) -> None:
        staging = self._staging(table)
        if staging.has(_PENDING_COMMIT) and (
            pending := staging.read(_PENDING_COMMIT).first()
        ):
            log.warning("%s: finishing an interrupted rewrite", table.name)
            self._publish_staged(table, _CommitManifest(*pending))
            staging.clear(_PENDING_COMMIT)
            staging.clear(_get_staging_table(table))

    def _publish_staged(self, table: Table, manifest: _CommitManifest) -> None:
        """Truncate each changed part and move its staged files in, to avoid writing rows twice."""
        staging_path = self._staging(table).path(_get_staging_table(table))
        table_path = self.path(table)
        empty_df = create_small_df(self.spark, [], manifest.schema).drop(
            *table.partition_by
        )
        files_by_dir = {part_dir: [] for part_dir in manifest.emptied}
        for file in manifest.files:
            files_by_dir.setdefault(posixpath.dirname(file), []).append(file)

        def publish_part(part_dir: str) -> None:
            files = files_by_dir[part_dir]
            part_path = f"{table_path}/{part_dir}"
            pending_files = [
                file
                for file in files
                if not filesystem.exists(self.spark, f"{table_path}/{file}")
            ]
            # If any new file is already in place, an interrupted commit has truncated this part.
            if pending_files == files and filesystem.exists(self.spark, part_path):
                empty_df.write.parquet(part_path, "overwrite")
            for file in pending_files:
                filesystem.move(
                    self.spark, f"{staging_path}/{file}", f"{table_path}/{file}"
                )

        run_concurrently(self.spark, publish_part, files_by_dir)
        self.spark.catalog.refreshByPath(table_path)

    def _staging(self, table: Table) -> "Warehouse":
        # Under the table directory, `_staging` is hidden from readers and deleted on full overwrite.
        return Warehouse(self.spark, f"{self.path(table)}/_staging")

    def _scan(self, table: Table) -> DataFrame:
        self.require(table)
        physical_table = (
            _get_staging_table(table)
            if PART_COLUMN in _get_partition_columns(table)
            else table
        )
        return self.spark.read.schema(physical_table.schema).parquet(self.path(table))

    def _overwrite(self, table: Table, rows: DataFrame, partition_mode: str) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", partition_mode
        )
        writer.partitionBy(*_get_partition_columns(table)).parquet(
            self.path(table), compression="zstd"
        )


def _get_partition_columns(table: Table) -> tuple[str, ...]:
    supports_merge = table.partition_by and BATCH_ID_COLUMN not in table.partition_by
    return (*table.partition_by, PART_COLUMN) if supports_merge else table.partition_by


def _partition_path(columns: Sequence[str]) -> Column:
    return concat_ws("/", *(concat(lit(f"{name}="), name) for name in columns))


def _get_staging_table(table: Table) -> Table:
    return replace(table, name="rows", types={**table.types, PART_COLUMN: "int"})


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance rows to avoid small files and split skewed partitions across tasks."""
    return rows.hint("rebalance", *table.partition_by) if table.partition_by else rows


def _sort_within_files(table: Table, parts_df: DataFrame) -> DataFrame:
    """Sort each file by the table's key (its first column) so lookups can skip Parquet pages."""
    return parts_df.sortWithinPartitions(
        *_get_partition_columns(table), table.columns[0]
    )


def _plan_merge(
    table: Table, target_df: DataFrame, matched_df: DataFrame, source_df: DataFrame
) -> _MergePlan:
    """Determine which parts change, using per-part row counts of the affected partitions."""
    partition_path = _partition_path(table.partition_by)

    def count_rows_per_part(rows: DataFrame) -> dict[tuple[str, int | None], int]:
        counts_df = (
            rows.groupBy(*_get_partition_columns(table))
            .count()
            .select(partition_path, PART_COLUMN, "count")
        )
        return {(name, part): count for name, part, count in counts_df.collect()}

    change_counts = count_rows_per_part(
        matched_df.unionByName(source_df, allowMissingColumns=True)
    )
    target_counts = count_rows_per_part(
        target_df.filter(partition_path.isin(list({name for name, _ in change_counts})))
    )
    rewritten = change_counts.keys() & target_counts.keys()
    emptied = {part for part in rewritten if change_counts[part] == target_counts[part]}
    latest_parts = dict(sorted(target_counts))
    assignments = []
    for name, insert_count in (
        (name, count) for (name, part), count in change_counts.items() if part is None
    ):
        last_part = (name, latest_parts.get(name, 0))
        if (
            target_counts.get(last_part, 0)
            - change_counts.get(last_part, 0)
            + insert_count
            <= ROWS_PER_PART
        ):
            assignments.append((*last_part, 1))
            rewritten.add(last_part)
            emptied.discard(last_part)
        else:
            assignments.append(
                (name, last_part[1] + 1, math.ceil(insert_count / ROWS_PER_PART))
            )
    part_dirs = (
        [f"{name}/{PART_COLUMN}={part}" for name, part in parts]
        for parts in (rewritten, emptied)
    )
    return _MergePlan(assignments, *part_dirs)


def _build_merged_rows(
    table: Table,
    target_df: DataFrame,
    changed: Sieve,
    source_df: DataFrame,
    plan: _MergePlan,
) -> DataFrame:
    """Build the merged rows of the affected parts, avoiding a shuffle for most retained rows.

    Only new rows add files to a part, so small files are compacted only in parts receiving new rows.
    """
    partition_columns = _get_partition_columns(table)
    target_df = target_df.filter(
        _partition_path(partition_columns).isin(plan.rewritten)
    )
    has_inserts = _partition_path(partition_columns).isin(
        [f"{name}/{PART_COLUMN}={part}" for name, part, _ in plan.places]
    )
    needs_compaction = has_inserts & (col("_metadata.file_size") < SMALL_FILE_BYTES)
    shuffle_df = target_df.filter(needs_compaction)
    passthrough_df = target_df.filter(~needs_compaction)
    if changed.words is not None:
        shuffle_df = shuffle_df.unionByName(changed.sift(passthrough_df))
    merged_df = _assign_parts(table, source_df, plan).unionByName(
        changed.compare(shuffle_df, "anti")
    )
    num_target_parts = sum(num_parts for *_, num_parts in plan.places)
    num_partitions = max(
        num_target_parts, source_df.sparkSession.sparkContext.defaultParallelism
    )
    return merged_df.repartition(num_partitions, *partition_columns).unionByName(
        changed.sift(passthrough_df, "anti")
    )


def _assign_parts(table: Table, rows: DataFrame, plan: _MergePlan) -> DataFrame:
    """Hash-distribute new rows across the parts that the plan assigns to their partition."""
    assignments_df = create_small_df(
        rows.sparkSession, plan.places, "_partition string, _first int, _parts int"
    )
    row_hash = F.hash(*(f"`{name}`" for name in rows.columns))
    joined_df = rows.join(
        broadcast(assignments_df),
        _partition_path(table.partition_by) == col("_partition"),
    )
    return joined_df.select(
        rows["*"], (col("_first") + pmod(row_hash, "_parts")).alias(PART_COLUMN)
    )
