"""Load raw data into a warehouse, unchanged: CSV exports, review files and the exchange rate."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit, zeroifnull

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.rates import CURRENCY_PAIR, get_latest_rate
from tallyhouse.scratch import materialize
from tallyhouse.session import temporary_settings
from tallyhouse.sources import filesystem
from tallyhouse.sources.csv_files import FILE_POSITION, Export, read_export
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.review_drops import (
    SMALL_FILE_SETTINGS,
    parse_review_files,
    read_review_files,
)
from tallyhouse.sources.tables import EXCHANGE_RATES, RAW_TABLES, REVIEWS, Table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REVIEW_RECORDS = Table("review_records", {"file_id": "bigint", **REVIEWS.types})
MALFORMED_REVIEWS = Table(
    "malformed_review_records", {"file_id": "bigint", "record": "string"}
)

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class LoadResult:
    """A loaded table with its discovered schema and the record and error counts of its export."""

    table: Table
    records: int
    set_aside: int
    bad_numbers: int


@dataclass(frozen=True)
class IngestReport:
    """The load result of each overwritten table, and the tables that were skipped."""

    loads: list[LoadResult]
    skipped: list[Table]

    @property
    def replaced(self) -> list[Table]:
        return [result.table for result in self.loads]


def get_malformed_records_table(table: Table) -> Table:
    """Return the quarantine table for export records with more fields than the header."""
    column_types = {"table_name": "string", "file": "string", "record": "string"}
    return Table(f"set_aside_{table.name}_records", column_types)


def ingest_exports(
    warehouse: Warehouse, csv_dir: str, export_names: Mapping[str, str] | None = None
) -> IngestReport:
    """Overwrite each raw table that has an export in `csv_dir`, leaving the others unchanged.

    A table's export is the directory `<table>` or the file `<table>.csv`, unless `export_names`
    maps the table to another name. The directory and the headers are validated before any write.
    Records with too many fields are quarantined intact; see `get_malformed_records_table`.
    """
    spark = warehouse.spark
    export_names = export_names or {}
    if unknown_tables := set(export_names) - {table.name for table in RAW_TABLES}:
        raise ValueError(f"not raw tables: {', '.join(sorted(unknown_tables))}")
    if not filesystem.has_data(spark, csv_dir):
        raise FileNotFoundError(f"the export folder {csv_dir} is missing or empty")

    def open_export(table: Table) -> Export | None:
        custom_name = export_names.get(table.name)
        for name in [custom_name] if custom_name else [table.name, f"{table.name}.csv"]:
            if filesystem.has_data(spark, f"{csv_dir}/{name}"):
                return read_export(spark, f"{csv_dir}/{name}", table)
        log.warning("no export of %s in %s; skipping it", table.name, csv_dir)
        return None

    # Both scans of an export must use the same input splits, even if the executor count changes.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with temporary_settings(spark, {_MIN_PARTITIONS_SETTING: min_partitions}):
        exports = dict(
            zip(
                RAW_TABLES,
                run_concurrently(spark, open_export, RAW_TABLES),
                strict=True,
            )
        )
        tables_to_load = [table for table in RAW_TABLES if exports[table]]
        results = run_concurrently(
            spark,
            lambda table: _load_export(warehouse, table, exports[table]),
            tables_to_load,
        )
    return IngestReport(
        results, [table for table in RAW_TABLES if table not in tables_to_load]
    )


def _load_export(warehouse: Warehouse, table: Table, export: Export) -> LoadResult:
    warehouse.replace(table, export.rows)
    result = LoadResult(
        Table(table.name, dict(export.rows.dtypes)), **export.counts.get
    )
    malformed_table = get_malformed_records_table(table)
    if result.set_aside:
        warehouse.replace(
            malformed_table, export.set_aside.withColumn("table_name", lit(table.name))
        )
    else:
        warehouse.clear(malformed_table)
    log.log(
        logging.WARNING if result.set_aside or result.bad_numbers else logging.INFO,
        "%s: %d rows, %d columns, %d records set aside, %d unreadable numbers",
        table.name,
        result.records - result.set_aside,
        len(_get_exported_columns(result.table)),
        result.set_aside,
        result.bad_numbers,
    )
    return result


def _get_exported_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name != FILE_POSITION]


def compute_storage_stats(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count the rows, exported columns, null values and characters in each stored table."""

    def compute_table_stats(table: Table) -> DataFrame:
        exported_columns = _get_exported_columns(table)
        string_columns = [
            f"`{name}`" for name in exported_columns if table.types[name] == "string"
        ]
        char_counts = (zeroifnull(F.sum(length(column))) for column in string_columns)
        return warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(exported_columns)).alias("n_cols"),
            sum(count_if(isnull(f"`{name}`")) for name in exported_columns).alias(
                "n_nulls"
            ),
            sum(char_counts, lit(0).cast("bigint")).alias("n_chars"),
        )

    return union_all(map(compute_table_stats, tables))


def reconcile_load_counts(warehouse: Warehouse, report: IngestReport) -> DataFrame:
    """Join each loaded table's ingestion counts with its storage statistics."""
    load_counts = create_small_df(
        warehouse.spark,
        [
            (result.table.name, result.records, result.set_aside, result.bad_numbers)
            for result in report.loads
        ],
        "table_name string, n_records bigint, set_aside bigint, bad_numbers bigint",
    )
    metric_columns = [
        "n_records",
        "set_aside",
        "n_rows",
        "n_cols",
        "bad_numbers",
        "n_nulls",
        "n_chars",
    ]
    storage_stats = compute_storage_stats(warehouse, report.replaced)
    return storage_stats.join(load_counts, "table_name").select(
        "table_name", *metric_columns
    )


def load_review_drops(warehouse: Warehouse, input_dir: str) -> None:
    """Overwrite `REVIEW_RECORDS` with the records parsed from the review files in `input_dir`.

    Records with more fields than their header go to `MALFORMED_REVIEWS` instead.
    """
    with temporary_settings(warehouse.spark, SMALL_FILE_SETTINGS):
        records = materialize(
            parse_review_files(read_review_files(warehouse.spark, input_dir))
        )
    is_malformed = col("has_extra_fields")
    for table, condition in (
        (REVIEW_RECORDS, ~is_malformed),
        (MALFORMED_REVIEWS, is_malformed),
    ):
        warehouse.replace(table, records.filter(condition).select(table.columns))


def refresh_rate(warehouse: Warehouse, source: DataFrame | float) -> None:
    """Overwrite the exchange rate table with a given rate or the latest fetched page's rate."""
    rate = get_latest_rate(source) if isinstance(source, DataFrame) else float(source)
    rate_df = create_small_df(
        warehouse.spark, [(CURRENCY_PAIR, rate)], EXCHANGE_RATES.schema
    )
    warehouse.replace(EXCHANGE_RATES, rate_df)
    log.info("stored the rate %s = %s", CURRENCY_PAIR, rate)
