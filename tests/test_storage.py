"""Tests for warehouse tables, CSV files and shared scratch storage."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tallyhouse import scratch
from tallyhouse.session import temporary_settings
from tallyhouse.sources import filesystem
from tallyhouse.sources import warehouse as storage
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import BATCH_ID_COLUMN, MissingTableError
from tests.support import assert_same_rows, collect_tuples

STOCK_TABLE = Table(
    "stock", {"id": "string", "units": "int", "month": "int"}, ("month",)
)

# Synthetic strings covering delimiter, quoting, whitespace and encoding edge cases.
EDGE_CASE_STRINGS = [
    *[
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        '\\"',
        "  padded\t",
        " ",
        "N/A",
        "#1",
        "São 🐌",
    ],
    *["one\ntwo", "one\r\ntwo", "one\rtwo", "\n"],
]


def create_stock_df(spark, *rows):
    return create_small_df(spark, rows, STOCK_TABLE.schema)


def list_parquet_files(warehouse, table, partition):
    return sorted(Path(warehouse.path(table), partition).rglob("*.parquet"))


def test_merge_rewrites_only_affected_partitions(spark, warehouse, either_batch_size):
    warehouse.replace(
        STOCK_TABLE,
        create_stock_df(spark, ("a", 1, 1), ("b", 1, 2), ("b", 2, 2), (None, 1, 2)),
    )
    unaffected_files = list_parquet_files(warehouse, STOCK_TABLE, "month=1")
    for _ in range(2):
        warehouse.merge(
            STOCK_TABLE, create_stock_df(spark, ("b", 9, 3), ("c", 1, 3)), ["id"]
        )
        expected = [("a", 1, 1), (None, 1, 2), ("b", 9, 3), ("c", 1, 3)]
        assert_same_rows(collect_tuples(warehouse.read(STOCK_TABLE)), expected)
    assert list_parquet_files(warehouse, STOCK_TABLE, "month=1") == unaffected_files


def test_merge_can_empty_and_repopulate_partition(spark, warehouse):
    warehouse.replace(STOCK_TABLE, create_stock_df(spark, ("a", 1, 1), ("b", 1, 2)))
    changed_keys_df = create_stock_df(spark, ("a", 0, 0), ("b", 0, 0))
    warehouse.merge(
        STOCK_TABLE,
        create_stock_df(spark, ("a", 1, 3)),
        ["id"],
        changed=changed_keys_df,
    )
    assert collect_tuples(warehouse.read(STOCK_TABLE)) == [("a", 1, 3)]
    assert collect_tuples(
        spark.read.parquet(warehouse.path(STOCK_TABLE)).select(STOCK_TABLE.columns)
    ) == [("a", 1, 3)]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(warehouse, STOCK_TABLE, "")
        )
        == 1
    )
    warehouse.merge(STOCK_TABLE, create_stock_df(spark, ("a", 2, 1)), ["id"])
    assert collect_tuples(warehouse.read(STOCK_TABLE)) == [("a", 2, 1)]


def test_single_key_merge_rewrites_only_one_file_in_partition(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "ROWS_PER_PART", 20)
    rows = [(f"id{i}", 1, 1) for i in range(100)]
    warehouse.replace(STOCK_TABLE, create_stock_df(spark, *rows[:10]))
    warehouse.merge(STOCK_TABLE, create_stock_df(spark, *rows[10:]), ["id"])
    files_before = set(list_parquet_files(warehouse, STOCK_TABLE, "month=1"))
    monkeypatch.setattr(storage, "ROWS_PER_PART", 5)
    warehouse.merge(STOCK_TABLE, create_stock_df(spark, ("id0", 2, 1)), ["id"])
    assert (
        len(files_before) == 6
        and len(
            files_before - set(list_parquet_files(warehouse, STOCK_TABLE, "month=1"))
        )
        == 1
    )
    assert_same_rows(
        collect_tuples(warehouse.read(STOCK_TABLE)), [("id0", 2, 1), *rows[1:]]
    )


def test_failed_rewrite_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(STOCK_TABLE, create_stock_df(spark, ("a", 1, 1)))
    error_expr = raise_error("id").cast("int")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.rewrite(STOCK_TABLE, lambda df: df.withColumn("units", error_expr))
    assert collect_tuples(warehouse.read_for_update(STOCK_TABLE)) == [("a", 1, 1)]


def test_merge_recovers_from_crash_during_partition_swap(spark, warehouse, monkeypatch):
    warehouse.replace(
        STOCK_TABLE,
        create_stock_df(spark, ("a", 1, 1), ("bystander", 1, 1), ("b", 1, 2)),
    )
    updates_df = create_stock_df(spark, ("a", 2, 1), ("b", 2, 3))

    def delete_partition_and_crash(table, _):
        for file in list_parquet_files(warehouse, table, "month=1"):
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "_publish_staged", delete_partition_and_crash)
        warehouse.merge(STOCK_TABLE, updates_df, ["id"])
    warehouse.merge(STOCK_TABLE, updates_df, ["id"])
    assert_same_rows(
        collect_tuples(warehouse.read(STOCK_TABLE)),
        [*collect_tuples(updates_df), ("bystander", 1, 1)],
    )


@pytest.mark.parametrize("moves", [0, 1])
def test_merge_recovers_from_crash_between_file_moves(
    spark, warehouse, monkeypatch, moves
):
    monkeypatch.setattr(storage, "SMALL_FILE_BYTES", 0)
    warehouse.replace(
        STOCK_TABLE, create_stock_df(spark, ("a", 1, 1), ("bystander", 1, 1))
    )
    original_move = filesystem.move
    completed_moves = []

    def move_or_crash(*args):
        if len(completed_moves) == moves:
            raise KeyboardInterrupt
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "move", move_or_crash)
        warehouse.merge(STOCK_TABLE, create_stock_df(spark, ("a", 2, 1)), ["id"])
    recovered_df = warehouse.read_for_update(warehouse.as_stored(STOCK_TABLE))
    assert_same_rows(collect_tuples(recovered_df), [("a", 2, 1), ("bystander", 1, 1)])


def test_append_batch_is_idempotent(spark, warehouse):
    log_table = Table(
        "log", {"id": "bigint", BATCH_ID_COLUMN: "bigint"}, (BATCH_ID_COLUMN,)
    )
    for batch_id in (0, 0, 1, 1):
        warehouse.append_batch(log_table, spark.range(1), batch_id)
    assert_same_rows(collect_tuples(warehouse.read(log_table)), [(0, 0), (0, 1)])


def test_uncommitted_table_is_treated_as_missing(spark, warehouse, caplog):
    create_stock_df(spark, ("a", 1, 1)).write.parquet(
        f"{warehouse.path(STOCK_TABLE)}/_temporary/0"
    )
    Path(warehouse.path(STOCK_TABLE), "month=1").mkdir()
    with pytest.raises(MissingTableError, match="stock"):
        warehouse.read(STOCK_TABLE)
    assert warehouse.read_or_empty(STOCK_TABLE).isEmpty()
    assert "stock" in caplog.text


@pytest.fixture(params=["128m", "700"], ids=["whole files", "many blocks"])
def any_file_size(spark, request):
    """Run the test twice: with files read whole, and with small input splits to simulate large files."""
    settings = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with temporary_settings(spark, settings):
        yield


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch.scratch_tables(spark) as write_scratch_table:
        scratch_df = write_scratch_table(spark.range(3))
        files = [Path(file.removeprefix("file://")) for file in scratch_df.inputFiles()]
        materialized_df = scratch.materialize(scratch_df)
        assert all(file.exists() for file in files)
    assert materialized_df.count() == 3 and not any(file.exists() for file in files)


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_paths_are_under_shared_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs://cluster/work/1"
    )
    conf = {scratch.CHECKPOINT_DIR_SETTING: "hdfs://cluster/work/"}
    scratch_path = scratch.new_scratch_path(
        SimpleNamespace(sparkContext=spark_context, conf=conf), "trial"
    )
    assert scratch_path.startswith("hdfs://cluster/work/trial-")
