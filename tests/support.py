"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.definitions import with_dependencies
from tallyhouse.session import build_session
from tallyhouse.sources import tables
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.tables import Table

SOURCE_TABLES = (
    *tables.RAW_TABLES,
    tables.EXCHANGE_RATES,
    tables.RATE_PAGES,
    tables.ORDER_UPDATES,
    tables.REVIEW_FILES,
)

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_local_session() -> SparkSession:
    """Build a local session in a daylight saving time zone, which must not affect any result."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(name: str) -> str:
    """Return the path of the named data folder under `TEST_DATA_DIR`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with nulls."""
    values = [[row.get(name) for name in table.columns] for row in rows]
    return create_small_df(spark, values, table.schema)


def write_tables(folder: Path, rows_by_table: Mapping[Table, Sequence[Mapping]]) -> str:
    """Write every source table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
        )
        arrow_table = pa.Table.from_pylist(list(rows_by_table.get(table, [])), schema)
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def read_tables(folder: str) -> dict[Table, list[dict]]:
    """Read the rows of every source table in a data folder."""
    return {
        table: pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
        for table in SOURCE_TABLES
    }


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in rows.collect()]


def open_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load the source tables from a data folder."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.sql(
            f"CREATE TABLE {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def run_duckdb_query(folder: str, query: str) -> pd.DataFrame:
    """Run a query in DuckDB. The query may reference the library's SQL definitions."""
    with open_duckdb(folder) as connection:
        return connection.sql(with_dependencies(query)).df()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for the query."""
    with open_duckdb(folder) as connection:
        expected = connection.sql(query)
        expected_schema = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert [
            (name, _DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
        ] == expected_schema
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


def get_final_plan(rows: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_exchanges(rows: DataFrame) -> list:
    """Run the query and return the shuffle Exchange nodes in its physical plan."""

    def find_exchanges(node) -> Iterator:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from find_exchanges(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from find_exchanges(node.plan())
        elif node.nodeName() == "Exchange":
            yield node
        for i in range(node.children().size()):
            yield from find_exchanges(node.children().apply(i))

    rows.collect()
    return list(find_exchanges(rows._jdf.queryExecution().executedPlan()))


def shuffles(rows: DataFrame) -> list[tuple[set[str], int]]:
    """Run the query and return the column names and row count of each shuffle."""
    return [
        (
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in get_shuffle_exchanges(rows)
    ]


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
