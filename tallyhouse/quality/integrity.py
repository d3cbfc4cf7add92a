"""Check referential integrity and profile columns to catch broken exports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.joins import union_all
from tallyhouse.sources import tables
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


class ForeignKey(NamedTuple):
    """A column of `child` that should reference exactly one row of `parent`."""

    child: Table
    key: str
    parent: Table


FOREIGN_KEYS = (
    ForeignKey(tables.ORDER_ITEMS, "order_id", tables.ORDERS),
    ForeignKey(tables.PAYMENTS, "order_id", tables.ORDERS),
    ForeignKey(tables.REVIEWS, "order_id", tables.ORDERS),
    ForeignKey(tables.ORDER_ITEMS, "product_id", tables.PRODUCTS),
    ForeignKey(tables.ORDER_ITEMS, "seller_id", tables.SELLERS),
    ForeignKey(tables.ORDERS, "customer_id", tables.CUSTOMERS),
    ForeignKey(tables.PRODUCTS, "product_category_name", tables.CATEGORY_TRANSLATION),
)


def key_integrity(warehouse: Warehouse) -> DataFrame:
    """Count null keys, orphan rows and duplicate parent keys for each of the `FOREIGN_KEYS`.

    Child and parent rows are counted per key in a single aggregation, which avoids join fan-out.
    """

    def select_keys(fk: ForeignKey, table: Table) -> DataFrame:
        return warehouse.read(table).select(
            lit(FOREIGN_KEYS.index(fk)).alias("link"),
            col(fk.key).alias("key"),
            lit(table is fk.child).alias("is_child"),
        )

    key_counts = (
        union_all(
            select_keys(fk, table)
            for fk in FOREIGN_KEYS
            for table in (fk.child, fk.parent)
        )
        .groupBy("link", "key")
        .agg(
            count_if("is_child").alias("children"),
            count_if(~col("is_child")).alias("parents"),
        )
    )
    has_key = isnotnull("key")
    child_count = col("children")
    parent_count = col("parents")
    fk_stats = key_counts.groupBy("link").agg(
        F.sum(child_count).alias("child_rows"),
        F.sum(when(~has_key, child_count)).alias("null_keys"),
        F.sum(when(has_key & (parent_count == 0), child_count)).alias("orphan_rows"),
        F.sum(when(has_key & (parent_count > 1), child_count)).alias("multiplied_rows"),
        count_if(has_key & (parent_count > 1)).alias("repeated_parent_keys"),
        F.sum(when(~has_key, parent_count)).alias("null_parent_keys"),
    )
    fk_metadata = create_small_df(
        warehouse.spark,
        [
            (index, fk.child.name, fk.key, fk.parent.name)
            for index, fk in enumerate(FOREIGN_KEYS)
        ],
        "link int, child_table string, key_column string, parent_table string",
    )
    return fk_metadata.join(fk_stats, "link", "left").drop("link").fillna(0)


def column_profile(warehouse: Warehouse) -> DataFrame:
    """Compute each raw column's null count, min, max, max length and approximate distinct count."""
    return union_all(
        profile_columns(warehouse.read(table), table.name)
        for table in tables.RAW_TABLES
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of statistics per string or numeric column of `df`, using a single scan."""
    column_stats = array([_column_stats(name, dtype) for name, dtype in df.dtypes])
    stats_df = df.agg(column_stats.alias("columns"))
    return stats_df.select(lit(table_name).alias("table_name"), inline("columns"))


def _column_stats(name: str, dtype: str) -> Column:
    is_string = dtype == "string"
    value = nan_to_null(name) if dtype == "double" else col(name)
    null_value = lit(None)
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_nulls"),
        (null_value if is_string else F.min(value)).cast("double").alias("min_value"),
        (null_value if is_string else F.max(value)).cast("double").alias("max_value"),
        (F.max(length(value)) if is_string else null_value)
        .cast("int")
        .alias("max_length"),
        hll_sketch_estimate(distinct_sketch(value)).alias("n_distinct"),
    )
