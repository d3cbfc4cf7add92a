"""Read a warehouse's raw tables and derive the fact table and order summary used by analyses."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean_products
from tallyhouse.operators.facts import FactInputs, build_facts
from tallyhouse.operators.rates import get_stored_rate
from tallyhouse.operators.summary import summarise_orders
from tallyhouse.sources import tables
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


def load_fact_inputs(warehouse: Warehouse, extra_columns: bool = False) -> FactInputs:
    """Load the fact table's inputs. Orders, items and products are required; the rest are optional.

    With `extra_columns`, additional columns in the stored orders and items pass through to the
    fact rows.
    """
    inputs = FactInputs(
        orders=warehouse.read(tables.ORDERS),
        items=warehouse.read(tables.ORDER_ITEMS),
        products=warehouse.read(tables.PRODUCTS),
        translation=warehouse.read_or_empty(tables.CATEGORY_TRANSLATION),
        customers=warehouse.read_or_empty(tables.CUSTOMERS),
        payments=warehouse.read_or_empty(tables.PAYMENTS),
        reviews=warehouse.read_or_empty(tables.REVIEWS),
        rate=get_stored_rate(warehouse.read_or_empty(tables.EXCHANGE_RATES)),
    )
    if not extra_columns:
        return inputs
    stored_tables = (
        warehouse.as_stored(table) for table in (tables.ORDERS, tables.ORDER_ITEMS)
    )
    return inputs.with_extra_columns(*map(warehouse.read, stored_tables))


def load_matching_fact_inputs(warehouse: Warehouse) -> FactInputs:
    """Load the fact inputs, with extra columns if the stored fact table was built with them."""
    return load_fact_inputs(
        warehouse, warehouse.as_stored(tables.FACTS).columns != tables.FACTS.columns
    )


def load_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a stored table from `data_dir`."""
    return Warehouse(spark, data_dir).read(table)


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from `data_dir`, including updates, or build it if none is stored."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(tables.FACTS):
        return warehouse.read(tables.FACTS)
    return build_facts(load_fact_inputs(warehouse))


def load_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order summary on the fly from the raw tables in `data_dir`."""
    warehouse = Warehouse(spark, data_dir)
    return summarise_orders(
        orders=warehouse.read(tables.ORDERS),
        items=warehouse.read_or_empty(tables.ORDER_ITEMS),
        customers=warehouse.read_or_empty(tables.CUSTOMERS),
        payments=warehouse.read_or_empty(tables.PAYMENTS),
        reviews=warehouse.read_or_empty(tables.REVIEWS),
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the products in `data_dir`."""
    warehouse = Warehouse(spark, data_dir)
    translation = warehouse.read_or_empty(tables.CATEGORY_TRANSLATION)
    return clean_products(warehouse.read(tables.PRODUCTS), translation)
