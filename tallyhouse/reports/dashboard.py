"""The eight dashboard reports and their filtered views.

These reports aggregate fact rows, so means and rates weight each order by its item count. For
order-level metrics, see `reports.revenue.order_level_kpis`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.numbers import percentage, rounded_mean, sum_cents
from tallyhouse.functions.text import to_title_case
from tallyhouse.operators.facts import (
    filter_known_category,
    filter_delivered,
    filter_by_year,
)

MONTH_COLUMNS = ["order_yearmonth", "order_year", "order_month"]
UNDEFINED_PAYMENT = "not_defined"
# The category chart shows from 5 to 20 categories.
MIN_CATEGORIES = 5
MAX_CATEGORIES = 20


def revenue_usd() -> Column:
    """Return an aggregate expression for revenue in USD, exact to the cent."""
    return (sum_cents("item_revenue_usd") / 100).alias("revenue_usd")


def _order_count() -> Column:
    return count_distinct("order_id").alias("order_count")


def _on_time_pct() -> Column:
    return percentage(count_if("on_time"), count("*")).alias("on_time_pct")


def _delivery_metrics() -> list[Column]:
    return [
        count("*").alias("total_orders"),
        count_if("on_time").alias("on_time_count"),
        _on_time_pct(),
        rounded_mean("delivery_days", 1).alias("avg_delivery_days"),
    ]


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Compute the five KPIs for delivered orders. `avg_order_value_usd` is a per-item average."""
    return filter_delivered(facts).agg(
        _order_count().alias("total_orders"),
        revenue_usd().alias("total_revenue_usd"),
        rounded_mean("item_revenue_usd", 2).alias("avg_order_value_usd"),
        rounded_mean("review_score", 2).alias("avg_review_score"),
        _on_time_pct(),
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Compute delivered revenue and order count per purchase month."""
    return _aggregate_by_month(facts, revenue_usd(), _order_count())


def delivery_performance(facts: DataFrame) -> DataFrame:
    """Compute on-time rate and mean delivery time per purchase month. `total_orders` counts fact rows."""
    return _aggregate_by_month(facts, *_delivery_metrics())


def year_overview(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Combine the `monthly_revenue` and `delivery_performance` metrics, optionally filtered by year."""
    return _aggregate_by_month(
        filter_by_year(facts, year), revenue_usd(), _order_count(), *_delivery_metrics()
    )


def _aggregate_by_month(facts: DataFrame, *metrics: Column) -> DataFrame:
    return (
        filter_delivered(facts)
        .groupBy(MONTH_COLUMNS)
        .agg(*metrics)
        .orderBy("order_year", "order_month")
    )


def top_categories(facts: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the `top_n` categories by delivered revenue, with the cumulative share of their total."""
    if top_n < 0:
        raise ValueError("top_n must not be negative")
    return with_cumulative_pct(
        _sort_by_revenue(category_totals(facts), "category").limit(top_n)
    )


def category_totals(facts: DataFrame) -> DataFrame:
    """Compute delivered revenue, order count, mean price and mean review score per known category."""
    return (
        filter_known_category(filter_delivered(facts))
        .groupBy(col("category_en").alias("category"))
        .agg(
            revenue_usd(),
            _order_count(),
            rounded_mean("price_usd", 2).alias("avg_price_usd"),
            rounded_mean("review_score", 2).alias("avg_review"),
        )
    )


def with_cumulative_pct(categories: DataFrame) -> DataFrame:
    """Add cumulative revenue as a percentage of the input total (Pareto curve) to `category_totals`."""
    rank_window = Window.orderBy(desc_nulls_last("revenue_usd"), "category")
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    revenue = sum_cents("revenue_usd")
    running_pct = percentage(
        revenue.over(running_window), revenue.over(total_window), halves_to_even=True
    )
    return categories.withColumn(
        "cumulative_pct", when(isnotnull("revenue_usd"), running_pct)
    )


def limit_top_categories(facts: DataFrame, shown: int = 10) -> DataFrame:
    """Return the top `shown` categories, with cumulative percentages still relative to the top 20."""
    if not MIN_CATEGORIES <= shown <= MAX_CATEGORIES:
        raise ValueError(f"shown must be from {MIN_CATEGORIES} to {MAX_CATEGORIES}")
    return _sort_by_revenue(top_categories(facts, MAX_CATEGORIES), "category").limit(
        shown
    )


def revenue_by_state(facts: DataFrame) -> DataFrame:
    """Compute delivered order count, revenue and mean review score per customer state."""
    state_totals = (
        filter_delivered(facts)
        .filter(isnotnull("customer_state"))
        .groupBy(col("customer_state").alias("state"))
        .agg(
            _order_count(),
            revenue_usd(),
            rounded_mean("review_score", 2).alias("avg_review"),
        )
    )
    return _sort_by_revenue(state_totals, "state")


def top_states(facts: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the `top_n` states by delivered revenue."""
    return revenue_by_state(facts).limit(top_n)


def _sort_by_revenue(report: DataFrame, tiebreaker_col: str) -> DataFrame:
    return report.orderBy(desc_nulls_last("revenue_usd"), tiebreaker_col)


def payment_breakdown(facts: DataFrame) -> DataFrame:
    """Compute delivered orders, revenue and mean payment per method. Spelling variants are not merged."""
    return _sort_and_label_payment_methods(_payment_totals(facts))


def payment_share(facts: DataFrame) -> DataFrame:
    """Return `payment_breakdown` with each method's percentage of orders."""
    total_orders = F.sum("order_count").over(Window.partitionBy())
    share_pct = percentage(col("order_count"), total_orders)
    return _sort_and_label_payment_methods(
        _payment_totals(facts).withColumn("share_pct", share_pct)
    )


def _payment_totals(facts: DataFrame) -> DataFrame:
    mean_payment = rounded_mean("total_payment", 2).alias("avg_payment_brl")
    known_payments = filter_delivered(facts).filter(
        col("payment_type") != UNDEFINED_PAYMENT
    )
    return known_payments.groupBy("payment_type").agg(
        _order_count(), revenue_usd(), mean_payment
    )


def _sort_and_label_payment_methods(payment_totals: DataFrame) -> DataFrame:
    sorted_totals = payment_totals.orderBy(desc("order_count"), "payment_type")
    return sorted_totals.withColumn("payment_type", to_title_case("payment_type"))


def review_distribution(facts: DataFrame) -> DataFrame:
    """Count fact rows per integer review score, across all order statuses."""
    return (
        facts.filter(isnotnull("review_score"))
        .groupBy(col("review_score").cast("int").alias("score"))
        .agg(count("*").alias("review_count"))
        .withColumn("score_label", concat("score", lit(" ★")))
        .orderBy("score")
    )


def late_vs_review(facts: DataFrame) -> DataFrame:
    """Compare mean review scores of on-time and late fact rows. Undelivered orders count as late."""
    status = when(col("on_time"), "On time").otherwise("Late")
    return (
        facts.filter(isnotnull("review_score"))
        .groupBy(status.alias("delivery_status"))
        .agg(
            rounded_mean("review_score", 2).alias("avg_review_score"),
            count("*").alias("order_count"),
        )
    )


def build_all_reports(facts: DataFrame) -> dict[str, DataFrame]:
    """Build the eight reports, keyed by name, with up to `MAX_CATEGORIES` top categories."""
    return {
        "kpi_summary": kpi_summary(facts),
        "monthly_revenue": monthly_revenue(facts),
        "top_categories": top_categories(facts, MAX_CATEGORIES),
        "revenue_by_state": revenue_by_state(facts),
        "payment_breakdown": payment_breakdown(facts),
        "delivery_performance": delivery_performance(facts),
        "review_distribution": review_distribution(facts),
        "late_vs_review": late_vs_review(facts),
    }


def build_filtered_reports(
    facts: DataFrame, year: int | None, num_categories: int
) -> dict[str, DataFrame]:
    """Build all reports for display, filtering the monthly ones by `year` and limiting the rankings."""
    return build_all_reports(facts) | {
        "monthly_revenue": monthly_revenue(filter_by_year(facts, year)),
        "top_categories": limit_top_categories(facts, num_categories),
        "revenue_by_state": top_states(facts),
        "payment_breakdown": payment_share(facts),
        "delivery_performance": delivery_performance(filter_by_year(facts, year)),
    }
