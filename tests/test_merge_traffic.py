"""Check that merges and corrections shuffle changed rows and avoid shuffling unchanged rows."""

import pytest

from tallyhouse.operators import joins
from tallyhouse.plans import corrections
from tallyhouse.session import temporary_settings
from tallyhouse.sources import tables
from tallyhouse.sources import warehouse as storage
from tallyhouse.sources.literals import create_small_df
from tests.samples import parse_datetime, records, update
from tests.support import assert_same_rows, shuffles, collect_tuples

STOCK_TABLE = tables.Table(
    "stock", {"id": "string", "units": "int", "month": "int"}, ("month",)
)


@pytest.fixture
def moved(spark, monkeypatch):
    """Record the shuffles of every warehouse write, treating all files and tables as large."""
    original_overwrite = storage.Warehouse._overwrite
    exchanges = []

    def spy_on_overwrite(self, table, df, mode):
        exchanges.extend(shuffles(df))
        original_overwrite(self, table, df, mode)

    monkeypatch.setattr(storage.Warehouse, "_overwrite", spy_on_overwrite)
    monkeypatch.setattr(storage, "SMALL_FILE_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield exchanges


def count_shuffled_rows_with_column(column, exchanges):
    return sum(row_count for columns, row_count in exchanges if column in columns)


@pytest.mark.usefixtures("either_batch_size")
def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse, moved):
    unchanged_rows = [(f"id{i}", 1, 1) for i in range(500)]
    old_rows = [("a", 1, 1), (None, 1, 1)]
    new_rows = [("a", 2, 1), (None, 2, 2)]
    warehouse.replace(
        STOCK_TABLE,
        create_small_df(spark, unchanged_rows + old_rows, STOCK_TABLE.schema),
    )
    moved.clear()
    warehouse.merge(
        STOCK_TABLE, create_small_df(spark, new_rows, STOCK_TABLE.schema), ["id"]
    )
    assert_same_rows(
        collect_tuples(warehouse.read(STOCK_TABLE)), unchanged_rows + new_rows
    )
    assert count_shuffled_rows_with_column("units", moved) <= len(old_rows + new_rows)


@pytest.mark.usefixtures("either_batch_size")
def test_small_files_are_shuffled_only_in_partitions_with_new_rows(
    spark, warehouse, moved, monkeypatch
):
    monkeypatch.setattr(storage, "SMALL_FILE_BYTES", 2**30)
    unchanged_rows = [*((f"id{i}", 1, 1) for i in range(500)), ("neighbour", 1, 2)]
    warehouse.replace(
        STOCK_TABLE,
        create_small_df(spark, [*unchanged_rows, ("a", 1, 1)], STOCK_TABLE.schema),
    )
    moved.clear()
    warehouse.merge(
        STOCK_TABLE, create_small_df(spark, [("a", 2, 2)], STOCK_TABLE.schema), ["id"]
    )
    assert_same_rows(
        collect_tuples(warehouse.read(STOCK_TABLE)), [*unchanged_rows, ("a", 2, 2)]
    )
    assert count_shuffled_rows_with_column("units", moved) <= 4
    assert (
        warehouse.read(STOCK_TABLE).selectExpr("input_file_name()").distinct().count()
        == 2
    )


def test_merge_retains_false_positives_from_saturated_bloom_filter(
    spark, warehouse, moved, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    old_rows = [(f"id{i}", 1, 1) for i in range(300)]
    new_rows = [(key, 2, 1) for key, _, _ in old_rows[:30]]
    warehouse.replace(STOCK_TABLE, create_small_df(spark, old_rows, STOCK_TABLE.schema))
    warehouse.merge(
        STOCK_TABLE, create_small_df(spark, new_rows, STOCK_TABLE.schema), ["id"]
    )
    assert_same_rows(
        collect_tuples(warehouse.read(STOCK_TABLE)), new_rows + old_rows[30:]
    )


def test_row_hashes_detect_null_position_and_duplicates_but_ignore_nan_and_signed_zero(
    spark,
):
    schema = "id string, a string, b string, x double"
    duplicate_row = ("repeat", "v", "v", 1.0)
    stored_rows = [
        ("moved", "v", None, 1.0),
        ("nan", "", "", None),
        ("zero", "", "", 0.0),
        duplicate_row,
        duplicate_row,
    ]
    corrected_rows = [
        ("moved", None, "v", 1.0),
        ("nan", "", "", float("nan")),
        ("zero", "", "", -0.0),
    ]
    input_dfs = (
        create_small_df(spark, rows, schema)
        for rows in (stored_rows, [*corrected_rows, duplicate_row])
    )
    changes_df, changed_keys_df = corrections._diff_tables(*input_dfs, "id")
    assert sorted(row.surplus for row in changes_df.collect()) == [-1, -1, 1]
    assert_same_rows(collect_tuples(changed_keys_df), [("moved",), ("repeat",)])
