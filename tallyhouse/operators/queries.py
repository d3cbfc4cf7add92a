"""Standalone queries that run each step from raw tables to fact rows on a data directory.

They show what a step adds or drops, which helps trace a reported metric back to its source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.text import to_title_case
from tallyhouse.operators import cleaning, facts, history, rates, rollups
from tallyhouse.plans.inputs import (
    load_catalog,
    load_facts,
    load_order_summary,
    load_table,
)
from tallyhouse.sources import tables
from tallyhouse.sources.warehouse import Warehouse

_ORDER_COLUMNS = ["order_id", "customer_id", "order_status"]
_PURCHASE_TIMESTAMP_COLUMN = "order_purchase_timestamp"
_ITEM_COLUMNS = ["order_id", "order_item_id", "product_id"]


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with their five timestamps parsed; invalid strings become null."""
    return cleaning.parse_order_timestamps(load_table(spark, data_dir, tables.ORDERS))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a valid purchase time, with parsed timestamps and calendar columns."""
    return cleaning.clean_orders(load_table(spark, data_dir, tables.ORDERS))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar columns and order row count for each purchase month."""
    calendar_columns = [
        "order_year",
        "order_month",
        "order_month_name",
        "order_yearmonth",
    ]
    return (
        clean_orders(spark, data_dir)
        .groupBy(calendar_columns)
        .agg(count("*").alias("order_rows"))
    )


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's whole days from purchase to actual and estimated delivery."""
    metrics = facts.with_delivery_metrics(clean_orders(spark, data_dir))
    return metrics.select("order_id", "delivery_days", "estimated_days")


def on_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders delivered by their estimated date; false if either timestamp is null."""
    metrics = facts.with_delivery_metrics(clean_orders(spark, data_dir))
    return metrics.select("order_id", "order_status", "on_time")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that have valid amounts, with their revenue and freight share."""
    return cleaning.clean_order_items(load_table(spark, data_dir, tables.ORDER_ITEMS))


def join_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category with every matching English translation."""
    columns = ["product_id", "product_category_name", "product_category_name_english"]
    return load_catalog(spark, data_dir).select(columns)


def category_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product rows by raw category name and label."""
    by_category = load_catalog(spark, data_dir).groupBy(
        "product_category_name", "category_en"
    )
    return by_category.agg(count("*").alias("product_rows"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a readable English category label."""
    return load_catalog(spark, data_dir)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that have a valid score, without the comment text."""
    return cleaning.clean_reviews(load_table(spark, data_dir, tables.REVIEWS))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payment type, maximum installments and total paid per order."""
    return rollups.payment_rollup(load_table(spark, data_dir, tables.PAYMENTS))


def payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and payment line count for each raw payment type."""
    by_type = load_table(spark, data_dir, tables.PAYMENTS).groupBy("payment_type")
    return by_type.agg(
        to_title_case("payment_type").alias("label"), count("*").alias("lines")
    )


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score per order."""
    return rollups.review_rollup(load_table(spark, data_dir, tables.REVIEWS))


def rate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the exchange rate from each stored converter page, or use the fallback rate."""
    return rates.extract_rates(load_table(spark, data_dir, tables.RATE_PAGES)).drop(
        "fetched_at"
    )


def currency_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert item amounts to USD at the stored exchange rate."""
    rate = rates.get_stored_rate(
        Warehouse(spark, data_dir).read_or_empty(tables.EXCHANGE_RATES)
    )
    converted = rates.with_usd_amounts(clean_order_items(spark, data_dir), rate)
    return converted.select(
        *_ITEM_COLUMNS, lit(rate).alias("rate"), "item_revenue_usd", "price_usd"
    )


def join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their valid items; an order without any keeps one row."""
    joined = facts.with_items(
        clean_orders(spark, data_dir), clean_order_items(spark, data_dir)
    )
    return joined.select(*_ORDER_COLUMNS, "order_item_id", "product_id", "item_revenue")


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid items with their product's category and weight."""
    joined = facts.with_product(
        clean_order_items(spark, data_dir), load_catalog(spark, data_dir)
    )
    return joined.select(*_ITEM_COLUMNS, "category_en", "product_weight_g")


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their customer's city and state."""
    orders = clean_orders(spark, data_dir).select(
        *_ORDER_COLUMNS, _PURCHASE_TIMESTAMP_COLUMN
    )
    return facts.with_customer(
        orders, load_table(spark, data_dir, tables.CUSTOMERS)
    ).drop(_PURCHASE_TIMESTAMP_COLUMN)


def join_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their payment rollup."""
    orders = clean_orders(spark, data_dir).select(
        *_ORDER_COLUMNS, _PURCHASE_TIMESTAMP_COLUMN
    )
    return facts.with_payment(
        orders, load_table(spark, data_dir, tables.PAYMENTS)
    ).drop(_PURCHASE_TIMESTAMP_COLUMN)


def join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their mean review score."""
    orders = clean_orders(spark, data_dir).select(
        *_ORDER_COLUMNS, _PURCHASE_TIMESTAMP_COLUMN
    )
    return facts.with_review(orders, load_table(spark, data_dir, tables.REVIEWS)).drop(
        _PURCHASE_TIMESTAMP_COLUMN
    )


def delivered_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that count as revenue: those whose status is exactly 'delivered'."""
    return facts.filter_delivered(load_facts(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, for analyses that must count each order once."""
    return load_order_summary(spark, data_dir)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each updated order's statuses with their validity intervals."""
    return history.build_status_history(
        load_table(spark, data_dir, tables.ORDER_UPDATES)
    )
