"""Run each batch job from a data directory into a new warehouse and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.operators.batches import split_into_ordered_batches
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import ingest, reporting
from tallyhouse.plans.inputs import load_fact_inputs, load_facts, load_table
from tallyhouse.reports.revenue import monthly_totals
from tallyhouse.sources import tables
from tallyhouse.sources.review_drops import write_review_files
from tallyhouse.sources.warehouse import Warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability and row count of each of the eight raw tables."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        warehouse.read_or_empty(table).select(
            lit(table.name).alias("table_name"),
            lit(warehouse.has(table)).alias("is_stored"),
            count("*").alias("n_rows"),
        )
        for table in tables.RAW_TABLES
    )


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review CSV files with varying headers into one typed table."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = f"{warehouse.root}/landing/{tables.REVIEW_FILES.name}"
    write_review_files(load_table(spark, data_dir, tables.REVIEW_FILES), landing_dir)
    ingest.load_review_drops(warehouse, landing_dir)
    return warehouse.read(ingest.REVIEW_RECORDS)


def exchange_rate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the exchange rate table with the rate from the latest fetched page."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        tables.EXCHANGE_RATES, load_table(spark, data_dir, tables.EXCHANGE_RATES)
    )
    ingest.refresh_rate(warehouse, load_table(spark, data_dir, tables.RATE_PAGES))
    return warehouse.read(tables.EXCHANGE_RATES)
