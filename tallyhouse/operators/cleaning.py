"""Cleaning rules for the raw tables. None of them deduplicates rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    isnotnull,
    lit,
    month,
    try_divide,
    year,
)

from tallyhouse.functions.numbers import nan_to_null, round_half_even
from tallyhouse.functions.text import strip, to_title_case
from tallyhouse.functions.times import month_name, parse_time, year_month
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.tables import (
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_LISTING_COUNT_COLUMNS,
    PRODUCT_MEASUREMENT_COLUMNS,
)

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "Unknown"
LOWEST_SCORE = 1
HIGHEST_POOR_SCORE = 2
MAX_REVIEW_SCORE = 5


def has_delivered_status() -> Column:
    """Return whether `order_status` is exactly 'delivered'; never null."""
    return col("order_status").eqNullSafe(DELIVERED)


def has_valid_score() -> Column:
    """Return whether `review_score` is between 1 and 5; null if the score is null."""
    return col("review_score").between(LOWEST_SCORE, MAX_REVIEW_SCORE)


def has_poor_score() -> Column:
    """Return whether `review_score` is between 1 and 2; null if the score is null."""
    return col("review_score").between(LOWEST_SCORE, HIGHEST_POOR_SCORE)


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the order timestamp columns that are present; invalid values become null."""
    columns = set(orders.columns)
    return orders.withColumns(
        {name: parse_time(name) for name in ORDER_TIMESTAMP_COLUMNS if name in columns}
    )


def with_calendar_columns(orders: DataFrame) -> DataFrame:
    """Add the year and month of purchase, as numbers and as labels."""
    purchased_at = col("order_purchase_timestamp")
    date_parts = {"order_year": year(purchased_at), "order_month": month(purchased_at)}
    return with_month_labels(orders.withColumns(date_parts))


def with_month_labels(orders: DataFrame) -> DataFrame:
    """Add the month of purchase as a display label and as a sortable year-month string."""
    purchased_at = col("order_purchase_timestamp")
    return orders.withColumns(
        {
            "order_month_name": month_name(purchased_at),
            "order_yearmonth": year_month(purchased_at),
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Keep orders of any status with a valid purchase timestamp and add calendar columns."""
    return with_calendar_columns(
        parse_order_timestamps(orders).filter(isnotnull("order_purchase_timestamp"))
    )


def with_item_revenue(items: DataFrame) -> DataFrame:
    """Add item revenue (price plus freight) and freight as a percentage of that revenue."""
    revenue = col("price") + col("freight_value")
    freight_pct = try_divide("freight_value", revenue) * 100
    return items.withColumns(
        {"item_revenue": revenue, "shipping_pct": round_half_even(freight_pct, 2)}
    )


def is_valid_item() -> Column:
    """Return whether price is positive and freight is present. Freight may be zero or negative."""
    has_valid_price = (col("price") > 0) & ~isnan("price")
    return has_valid_price & isnotnull("freight_value") & ~isnan("freight_value")


def clean_order_items(items: DataFrame) -> DataFrame:
    """Keep valid items and add their revenue."""
    return with_item_revenue(items.filter(is_valid_item()))


def with_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name. Duplicate translations produce duplicate product rows."""
    return null_safe_join(products, translation, "product_category_name", "left")


def format_category_label(name: Column | str) -> Column:
    """Format a category name as a readable label, such as 'Rain Gear' for ' rain_gear'."""
    return strip(to_title_case(name))


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add `category_en`: the English name, falling back to the original name, then 'Unknown'.

    English names are formatted before the join, so only untranslated products need per-row
    formatting. Text lengths and photo counts are dropped.
    """
    labelled = translation.withColumn(
        "label", format_category_label("product_category_name_english")
    )
    label = coalesce(
        "label", format_category_label("product_category_name"), lit(UNKNOWN_CATEGORY)
    )
    measurements = {
        name: nan_to_null(name)
        for name in PRODUCT_MEASUREMENT_COLUMNS
        if name in products.columns
    }
    return (
        with_translation(products, labelled)
        .withColumns({**measurements, "category_en": label})
        .drop("label", *PRODUCT_LISTING_COUNT_COLUMNS)
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a valid score and drop the comment column."""
    return reviews.filter(has_valid_score()).drop("review_comment_message")
