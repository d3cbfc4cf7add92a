"""Entry points that run each report against a data directory.

Fact-based reports use the directory's stored fact table if it exists, so they match the
dashboard. Otherwise Spark reads only the raw tables and columns that the report needs.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.facts import build_facts
from tallyhouse.operators.rollups import get_latest_updates
from tallyhouse.plans.inputs import (
    load_catalog,
    load_fact_inputs,
    load_facts,
    load_order_summary,
    load_table,
)
from tallyhouse.reports import (
    affinity,
    customers,
    dashboard,
    delivery,
    products,
    revenue,
    sellers,
    sketches,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources import tables
from tallyhouse.sources.warehouse import Warehouse


def _load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, tables.ORDER_ITEMS)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for delivered orders."""
    return dashboard.kpi_summary(load_facts(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered revenue and order count per purchase month."""
    return dashboard.monthly_revenue(load_facts(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Return the `top_n` categories by delivered revenue, with their cumulative share."""
    return dashboard.top_categories(load_facts(spark, data_dir), top_n)


def pareto_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue percentage (Pareto curve) over all known categories."""
    return dashboard.with_cumulative_pct(
        dashboard.category_totals(load_facts(spark, data_dir))
    )


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered order count, revenue and mean review score per customer state."""
    return dashboard.revenue_by_state(load_facts(spark, data_dir))


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered order count, revenue and mean payment per payment method."""
    return dashboard.payment_breakdown(load_facts(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time rate and mean delivery time per purchase month."""
    return dashboard.delivery_performance(load_facts(spark, data_dir))


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per integer review score."""
    return dashboard.review_distribution(load_facts(spark, data_dir))


def late_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean review scores of on-time and late deliveries."""
    return dashboard.late_vs_review(load_facts(spark, data_dir))


def year_filter(
    spark: SparkSession, data_dir: str, year: int | None = 2018
) -> DataFrame:
    """Compute monthly revenue and delivery performance for `year`, or for all years if None."""
    return dashboard.year_overview(load_facts(spark, data_dir), year)


def category_slice(spark: SparkSession, data_dir: str, shown: int = 10) -> DataFrame:
    """Return the top `shown` categories, with cumulative percentages still relative to the top 20."""
    return dashboard.limit_top_categories(load_facts(spark, data_dir), shown)


def top_states(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Return the `top_n` customer states by delivered revenue."""
    return dashboard.top_states(load_facts(spark, data_dir), top_n)


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of delivered orders."""
    return dashboard.payment_share(load_facts(spark, data_dir))


def order_level_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs with each order counted once."""
    return revenue.order_level_kpis(load_order_summary(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date revenue per state."""
    return revenue.revenue_growth(load_facts(spark, data_dir))


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per category, with rolling 7-day and 28-day totals."""
    return revenue.daily_revenue_rolling(load_facts(spark, data_dir))


def revenue_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when revenue most exceeded its baseline, with each day's top contributing category."""
    return revenue.revenue_peak_days(load_facts(spark, data_dir))


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the November and December revenue uplift per category and year."""
    return revenue.category_seasonality(load_facts(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of year, state and category."""
    return revenue.revenue_cube(load_facts(spark, data_dir))


def revenue_at_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue at the exchange rate as of each purchase and at the stored rate."""
    rate_pages = load_table(spark, data_dir, tables.RATE_PAGES)
    return revenue.revenue_at_purchase_rate(load_facts(spark, data_dir), rate_pages)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue before and after applying late-arriving order updates."""
    warehouse = Warehouse(spark, data_dir)
    inputs = load_fact_inputs(warehouse)
    updates = warehouse.read(tables.ORDER_UPDATES).dropna(subset="order_id")
    updated_orders = materialize(
        get_latest_updates(updates).select(tables.ORDERS.columns)
    )
    new_facts = build_facts(inputs.for_orders(updated_orders))
    return revenue.revenue_restatement(build_facts(inputs), updated_orders, new_facts)


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median order value per payment method and installment count."""
    return revenue.installment_profile(load_order_summary(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, price, assortment and freight."""
    return products.revenue_change_drivers(load_facts(spark, data_dir))


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and flag those making up the first 80%."""
    return products.product_pareto(load_facts(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and year."""
    return products.top_products_per_category(load_facts(spark, data_dir))


def freight_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freight cost and its share of the total charge per category and weight band."""
    return products.freight_by_weight(load_facts(spark, data_dir))


def delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of delivery time per state."""
    return delivery.delivery_percentiles(load_order_summary(spark, data_dir))


def delay_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by days of delivery delay."""
    return delivery.delay_vs_review(load_order_summary(spark, data_dir))


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval, seller handling and carrier transit times per month."""
    return delivery.fulfilment_stage_times(load_order_summary(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per state at the start of each day."""
    return delivery.open_order_backlog(load_order_summary(spark, data_dir))


def on_time_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which a state missed the on-time target."""
    return delivery.on_time_target_streaks(load_order_summary(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, on-time performance and review metrics per seller."""
    return sellers.seller_scorecard(
        load_order_summary(spark, data_dir), _load_items(spark, data_dir)
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freight, transit time and late-delivery metrics per seller state and customer state."""
    sellers_df = load_table(spark, data_dir, tables.SELLERS)
    return sellers.shipping_lanes(
        load_order_summary(spark, data_dir), _load_items(spark, data_dir), sellers_df
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first-purchase month."""
    return customers.cohort_retention(load_order_summary(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(load_order_summary(spark, data_dir))


def repurchase_after_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repurchase rates after late and on-time deliveries."""
    return customers.repurchase_after_late(load_order_summary(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased in the same order, with their association strength."""
    return affinity.bought_together(_load_items(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of categories purchased in the same order."""
    return affinity.frequent_category_sets(
        _load_items(spark, data_dir), load_catalog(spark, data_dir)
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into families: connected components of strongly co-purchased pairs."""
    return affinity.cluster_product_families(_load_items(spark, data_dir))


def anchor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank centrality in multi-product orders."""
    return affinity.compute_product_pagerank(_load_items(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per category and period from stored monthly sketches."""
    warehouse = Warehouse.scratch(spark)
    monthly_sketches = sketches.build_monthly_sketches(load_facts(spark, data_dir))
    warehouse.replace(sketches.MONTHLY_SKETCHES, monthly_sketches)
    return sketches.estimate_distinct_counts(warehouse.read(sketches.MONTHLY_SKETCHES))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item price quantiles per category."""
    return sketches.estimate_price_quantiles(load_facts(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top products by units sold without computing a count for every product."""
    return sketches.estimate_best_sellers(_load_items(spark, data_dir))
