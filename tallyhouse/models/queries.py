"""Entry points that fit and apply each model on the raw tables in a data directory.

Predictive models are trained on purchases before `cutoff` and evaluated on later ones.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    categories,
    complaints,
    delivery,
    forecast,
    recommendations,
    retention,
    satisfaction,
    segments,
    tastes,
)
from tallyhouse.plans.inputs import (
    load_catalog,
    load_facts,
    load_order_summary,
    load_table,
)
from tallyhouse.reports.customers import compute_customer_metrics
from tallyhouse.sources import tables
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

CUTOFF = date(2018, 7, 1)

_ITEM_TABLES = (tables.ORDER_ITEMS, tables.PRODUCTS, tables.SELLERS)


def _read_tables(spark: SparkSession, data_dir: str, *wanted: Table) -> list[DataFrame]:
    return [load_table(spark, data_dir, table) for table in wanted]


def _load_predicted_durations(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    item_dfs = _read_tables(spark, data_dir, *_ITEM_TABLES)
    return delivery.predict_log_durations(
        load_order_summary(spark, data_dir), *item_dfs, cutoff
    )


def _load_purchases(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    items = load_table(spark, data_dir, tables.ORDER_ITEMS)
    return recommendations.purchases_before(
        load_order_summary(spark, data_dir), items, cutoff
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict, as of purchase time, the probability that each order misses its promised date."""
    predictions = delivery.predict_lateness(
        _load_predicted_durations(spark, data_dir, cutoff)
    )
    log.info(
        "lateness on orders from %s: %s",
        cutoff,
        delivery.evaluate_lateness(predictions),
    )
    return predictions


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each order's delivery time and a delivery promise at a 90% service level."""
    predictions = delivery.predict_delivery_days(
        _load_predicted_durations(spark, data_dir, cutoff)
    )
    log.info(
        "days on orders from %s: %s",
        cutoff,
        delivery.evaluate_delivery_days(predictions),
    )
    return predictions


def late_review_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the review score lost to late delivery per state, with a 95% confidence interval."""
    return satisfaction.late_review_gap(load_order_summary(spark, data_dir))


def review_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how lateness, wait time, freight share and order size each affect review scores."""
    return satisfaction.fit_score_regression(load_order_summary(spark, data_dir))


def seller_review_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sellers' review scores, controlling for the products they sell."""
    sources = _read_tables(spark, data_dir, tables.ORDER_ITEMS, tables.REVIEWS)
    return satisfaction.estimate_seller_effects(*sources)


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, months: int = 5
) -> DataFrame:
    """Forecast monthly revenue per category through the November peak, alongside actuals."""
    return forecast.forecast_revenue(load_facts(spark, data_dir), cutoff, months)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten new products per customer, using purchase history only."""
    purchases = _load_purchases(spark, data_dir, cutoff)
    return recommendations.recommend_with_tuned_prior(
        purchases, cutoff, tastes.taste_groups
    )


def category_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten new products per customer, based on the catalog categories they buy from."""
    groups = recommendations.category_groups(load_catalog(spark, data_dir))
    purchases = _load_purchases(spark, data_dir, cutoff)
    return recommendations.recommend_with_tuned_prior(
        purchases, cutoff, lambda _: groups
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's category, to impute missing values and flag mislabelled products."""
    source_tables = (tables.PRODUCTS, tables.CATEGORY_TRANSLATION, tables.ORDER_ITEMS)
    return categories.impute_categories(*_read_tables(spark, data_dir, *source_tables))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        compute_customer_metrics(load_order_summary(spark, data_dir))
    )


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring themes in low-scoring reviews and their share per category and month."""
    sources = _read_tables(
        spark, data_dir, tables.REVIEWS, tables.ORDERS, tables.ORDER_ITEMS
    )
    return complaints.complaint_themes(*sources, load_catalog(spark, data_dir))


def late_delivery_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the future revenue lost to late deliveries in each state."""
    item_dfs = _read_tables(spark, data_dir, *_ITEM_TABLES)
    return retention.revenue_lost_to_lateness(
        load_order_summary(spark, data_dir), *item_dfs
    )
