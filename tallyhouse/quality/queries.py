"""Run each data quality check on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.inputs import load_fact_inputs, load_order_summary, load_table
from tallyhouse.quality import anomalies, audit, integrity, quarantine
from tallyhouse.sources import tables
from tallyhouse.sources.warehouse import Warehouse


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row that cleaning drops, with its rejection reason."""
    return quarantine.quarantine_rejects(
        Warehouse(spark, data_dir), Warehouse.scratch(spark)
    )


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphan rows and duplicate parent keys that would inflate revenue."""
    return integrity.key_integrity(Warehouse(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column to catch broken exports."""
    return integrity.column_profile(Warehouse(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments don't match their item totals, and orphaned payments."""
    payments = load_table(spark, data_dir, tables.PAYMENTS)
    return anomalies.payment_reconciliation(
        load_order_summary(spark, data_dir), payments
    )


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent timestamps or status."""
    return anomalies.find_timeline_anomalies(load_table(spark, data_dir, tables.ORDERS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item prices far from their product's median, such as decimal point errors."""
    return anomalies.price_outliers(load_table(spark, data_dir, tables.ORDER_ITEMS))


def revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every raw order item with reported revenue."""
    return audit.revenue_audit(load_fact_inputs(Warehouse(spark, data_dir)))
