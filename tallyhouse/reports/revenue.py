"""Revenue reports: breakdowns and trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    nullifzero,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import true_fraction, sum_cents, to_usd
from tallyhouse.functions.times import (
    month_index,
    month_index_to_year_month,
    year_month,
)
from tallyhouse.operators import quantiles
from tallyhouse.operators.facts import filter_known_category, filter_delivered
from tallyhouse.operators.joins import attach
from tallyhouse.operators.ordered import as_of_join
from tallyhouse.operators.rates import FALLBACK_RATE, extract_rates, valid_rate
from tallyhouse.operators.series import fill_gaps
from tallyhouse.reports.dashboard import UNDEFINED_PAYMENT, revenue_usd
from tallyhouse.scratch import materialize

PEAK_MONTHS = (11, 12)
BASELINE_WEEKS = 4


def revenue_cents() -> Column:
    """Return an aggregate expression for revenue in US cents, or 0 if there are no non-null values."""
    return zeroifnull(sum_cents("item_revenue_usd")).alias("cents")


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per purchase month across all order statuses, for reconciling runs."""
    return facts.groupBy("order_yearmonth").agg(
        count("*").alias("fact_rows"),
        count_distinct("order_id").alias("order_count"),
        revenue_usd(),
        (sum_cents("price_usd") / 100).alias("goods_usd"),
    )


def revenue_growth(facts: DataFrame) -> DataFrame:
    """Compute gap-filled monthly revenue per state, with YTD totals and MoM and YoY ratios."""
    totals = (
        filter_delivered(facts)
        .filter(isnotnull("customer_state"))
        .groupBy(
            col("customer_state").alias("state"),
            month_index("order_purchase_timestamp").alias("month"),
        )
        .agg(revenue_cents())
    )
    state_window = Window.partitionBy("state").orderBy("month")
    ytd_window = Window.partitionBy("state", floor(col("month") / 12)).orderBy("month")
    return fill_gaps(totals, "state", "month").select(
        "state",
        month_index_to_year_month("month").alias("order_yearmonth"),
        (col("cents") / 100).alias("revenue_usd"),
        (F.sum("cents").over(ytd_window) / 100).alias("ytd_revenue_usd"),
        try_divide("cents", lag("cents", 1).over(state_window)).alias("mom_ratio"),
        try_divide("cents", lag("cents", 12).over(state_window)).alias("yoy_ratio"),
    )


def _daily_category_cents(facts: DataFrame) -> DataFrame:
    order_date = to_date("order_purchase_timestamp").alias("order_date")
    category = col("category_en").alias("category")
    return filter_delivered(facts).groupBy(category, order_date).agg(revenue_cents())


def daily_revenue_rolling(facts: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per category, with rolling 7-day and 28-day totals."""
    category_window = Window.partitionBy("category").orderBy("order_date")

    def rolling_revenue(num_days: int) -> Column:
        return (
            F.sum("cents").over(
                category_window.rowsBetween(1 - num_days, Window.currentRow)
            )
            / 100
        )

    return fill_gaps(_daily_category_cents(facts), "category", "order_date").select(
        "category",
        "order_date",
        (col("cents") / 100).alias("revenue_usd"),
        rolling_revenue(7).alias("revenue_7d_usd"),
        rolling_revenue(28).alias("revenue_28d_usd"),
    )


def revenue_peak_days(facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` days by revenue above baseline, with each day's top contributing category.

    The baseline is the mean for the same weekday over the previous four weeks. Each daily total
    is exploded to the four later dates whose baseline includes it, which avoids a join or
    calendar table. The final unpartitioned windows process only one row per day.
    """
    is_current_day = col("weeks") == 0
    lagged_cents = when(is_current_day, 0).otherwise(col("cents"))
    per_category = (
        _daily_category_cents(facts)
        .withColumn("weeks", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .groupBy(
            "category", date_add("order_date", 7 * col("weeks")).alias("order_date")
        )
        .agg(
            F.sum(when(is_current_day, col("cents"))).alias("cents"),
            (F.sum(lagged_cents) / BASELINE_WEEKS).alias("usual"),
        )
    )
    excess = col("cents") - col("usual")
    category_sort_key = when(isnotnull("cents"), struct(-excess, "category"))
    per_day = per_category.groupBy("order_date").agg(
        F.sum("cents").alias("cents"),
        F.sum("usual").alias("usual"),
        min_by("category", category_sort_key).alias("top_category"),
        (F.max(excess) / 100).alias("category_excess_usd"),
    )
    sort_cols = [excess.desc(), "order_date"]
    return (
        per_day.filter(isnotnull("cents"))
        .withColumn("first_day", F.min("order_date").over(Window.partitionBy()))
        .filter(datediff("order_date", "first_day") >= 7 * BASELINE_WEEKS)
        .withColumn("peak_rank", row_number().over(Window.orderBy(*sort_cols)))
        .filter(col("peak_rank") <= top_n)
        .select(
            "order_date",
            "peak_rank",
            (col("cents") / 100).alias("revenue_usd"),
            (col("usual") / 100).alias("baseline_usd"),
            "top_category",
            "category_excess_usd",
        )
    )


def category_seasonality(facts: DataFrame) -> DataFrame:
    """Compare November and December revenue with the other months, per category and year."""
    is_peak_month = col("order_month").isin(*PEAK_MONTHS)

    def sum_revenue_if(condition: Column) -> Column:
        return zeroifnull(sum_cents(when(condition, col("item_revenue_usd")))) / 100

    peak_monthly_avg = col("peak_revenue_usd") / len(PEAK_MONTHS)
    off_peak_monthly_avg = col("other_revenue_usd") / (12 - len(PEAK_MONTHS))
    rank_window = Window.partitionBy("order_year").orderBy(
        desc("peak_revenue_usd"), "category"
    )
    return (
        filter_known_category(filter_delivered(facts))
        .groupBy(col("category_en").alias("category"), "order_year")
        .agg(
            sum_revenue_if(is_peak_month).alias("peak_revenue_usd"),
            sum_revenue_if(~is_peak_month).alias("other_revenue_usd"),
        )
        .withColumn("uplift", try_divide(peak_monthly_avg, off_peak_monthly_avg))
        .withColumn("peak_rank", row_number().over(rank_window))
    )


def revenue_cube(facts: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of year, state and category.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for year, 2 for state, 1 for category.
    """
    dimensions = ["order_year", "state", "category"]
    measures = {
        "revenue_usd": revenue_usd(),
        "order_count": count_distinct("order_id"),
        "avg_review": avg("review_score"),
        "on_time_share": true_fraction("on_time"),
    }
    return (
        filter_delivered(facts)
        .withColumnsRenamed({"customer_state": "state", "category_en": "category"})
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rollup_level", *dimensions, *measures)
    )


def revenue_at_purchase_rate(facts: DataFrame, rate_pages: DataFrame) -> DataFrame:
    """Compare monthly revenue at the latest exchange rate as of each purchase and at the stored rate.

    The as-of join runs on distinct purchase timestamps, of which there is at most one per second.
    """
    timestamp_col = "order_purchase_timestamp"
    sales = materialize(
        filter_delivered(facts)
        .filter(isnotnull("item_revenue"))
        .select(timestamp_col, "item_revenue", "item_revenue_usd")
    )
    # Materialize before filtering; otherwise predicate pushdown makes the parsing run twice.
    rates = materialize(
        extract_rates(rate_pages).select(
            "fetched_at", "page_id", valid_rate().alias("rate")
        )
    ).filter(isnotnull("rate"))
    as_of_rates = as_of_join(
        sales.select(timestamp_col).distinct(), rates, timestamp_col, "fetched_at"
    )

    historical_cents = sum_cents(
        to_usd("item_revenue", coalesce("rate", lit(FALLBACK_RATE)))
    )
    stored_cents = sum_cents("item_revenue_usd")
    return (
        attach(sales, as_of_rates, timestamp_col)
        .groupBy(year_month(timestamp_col).alias("order_yearmonth"))
        .agg(
            (historical_cents / 100).alias("historical_usd"),
            (stored_cents / 100).alias("stored_usd"),
            ((historical_cents - stored_cents) / 100).alias("difference_usd"),
            count_if(isnull("rate")).alias("fallback_rows"),
        )
    )


def revenue_restatement(
    facts: DataFrame, updated_orders: DataFrame, new_facts: DataFrame
) -> DataFrame:
    """Compare monthly revenue before and after `new_facts` replace the facts of `updated_orders`."""
    superseded = (
        updated_orders.select("order_id").distinct().withColumn("superseded", lit(True))
    )
    columns = ["order_yearmonth", "order_id", "item_revenue_usd"]
    old_rows = attach(filter_delivered(facts), superseded, "order_id").select(
        *columns, lit(True).alias("before"), isnull("superseded").alias("after")
    )
    new_rows = filter_delivered(new_facts).select(*columns, lit(False), lit(True))

    def sum_cents_if(flag: str) -> Column:
        return sum_cents(when(col(flag), col("item_revenue_usd"))).alias(
            f"cents_{flag}"
        )

    per_order = (
        old_rows.union(new_rows)
        .groupBy("order_yearmonth", "order_id")
        .agg(
            sum_cents_if("before"),
            sum_cents_if("after"),
            bool_or("before").alias("before"),
            bool_or("after").alias("after"),
        )
    )
    cents_before, cents_after = (
        zeroifnull(F.sum(name)) for name in ("cents_before", "cents_after")
    )
    return per_order.groupBy("order_yearmonth").agg(
        (cents_before / 100).alias("revenue_before_usd"),
        (cents_after / 100).alias("revenue_after_usd"),
        ((cents_after - cents_before) / 100).alias("change_usd"),
        count_if(col("before") & isnotnull("order_id")).alias("orders_before"),
        count_if(col("after") & isnotnull("order_id")).alias("orders_after"),
    )


def order_level_kpis(summary: DataFrame) -> DataFrame:
    """Compute monthly KPIs with each delivered order counted once."""
    month_col = "order_yearmonth"
    orders = materialize(
        summary.filter("is_delivered").select(
            year_month("purchased_at").alias(month_col),
            "customer_id",
            nullifzero("item_count").alias("item_count"),
            when(col("item_count") > 0, col("value_brl")).alias("value_brl"),
            "review_score",
            "is_late",
        )
    )
    order_value_stats = (
        quantiles.compute_cumulative_counts(orders, [month_col], "value_brl")
        .groupBy(month_col)
        .agg(
            quantiles.mean().alias("avg_order_value_brl"),
            quantiles.median().alias("median_order_value_brl"),
        )
    )
    monthly_metrics = orders.groupBy(month_col).agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        avg("item_count").alias("avg_items"),
        avg("review_score").alias("avg_review"),
        true_fraction("is_late").alias("late_share"),
    )
    return monthly_metrics.join(order_value_stats, month_col, "left").select(
        month_col,
        "order_count",
        "customer_count",
        "avg_order_value_brl",
        "median_order_value_brl",
        "avg_items",
        "avg_review",
        "late_share",
    )


def installment_profile(summary: DataFrame) -> DataFrame:
    """Compute mean and median order value per payment method and installment count."""
    group_cols = ["payment_type", "payment_installments"]
    orders = summary.filter(
        col("is_delivered")
        & (col("item_count") > 0)
        & (col("payment_type") != UNDEFINED_PAYMENT)
    ).withColumn("payment_installments", greatest("payment_installments", lit(1)))
    orders_per_method = F.sum(quantiles.value_count()).over(
        Window.partitionBy("payment_type")
    )
    return (
        quantiles.compute_cumulative_counts(orders, group_cols, "value_brl")
        .groupBy(group_cols)
        .agg(
            quantiles.value_count().alias("order_count"),
            (quantiles.value_count() / orders_per_method).alias("share_of_method"),
            quantiles.mean().alias("avg_order_value_brl"),
            quantiles.median().alias("median_order_value_brl"),
        )
    )
