"""Delivery reports: delivery times, late deliveries and their effect on review scores.

Every report reads the order summary, so each order counts once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.numbers import true_fraction
from tallyhouse.functions.times import (
    SECONDS_PER_HOUR,
    days_between,
    month_index,
    month_index_to_year_month,
    seconds_between,
    year_month,
)
from tallyhouse.operators import quantiles
from tallyhouse.operators.cleaning import has_poor_score
from tallyhouse.operators.filters import filter_not_null

ON_TIME_TARGET_PCT = 80
STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handling": ("approved_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
}


def is_below_target(on_time_count: Column, total_count: Column) -> Column:
    """Return whether the on-time rate is below `ON_TIME_TARGET_PCT`."""
    return on_time_count * 100 < total_count * ON_TIME_TARGET_PCT


def delivery_percentiles(summary: DataFrame) -> DataFrame:
    """Compute exact percentiles of days from purchase to delivery, per state."""
    durations = (
        filter_not_null(summary, "customer_state")
        .filter(col("is_delivered") & (col("delivered_at") >= col("purchased_at")))
        .select(
            col("customer_state").alias("state"),
            days_between("purchased_at", "delivered_at").alias("days"),
        )
    )
    return (
        quantiles.compute_cumulative_counts(durations, ["state"], "days")
        .groupBy("state")
        .agg(
            quantiles.value_count().alias("order_count"),
            *(quantiles.percentile(pct).alias(f"p{pct}_days") for pct in (50, 90, 99)),
            quantiles.percentile(100).alias("max_days"),
        )
    )


def delay_vs_review(summary: DataFrame, max_delay_days: int = 14) -> DataFrame:
    """Aggregate review scores by days of delay, rounded up and clamped to +/- `max_delay_days`."""
    delay = ceil(days_between("estimated_at", "delivered_at"))
    clamped_delay = greatest(least(delay, lit(max_delay_days)), lit(-max_delay_days))
    return (
        filter_not_null(summary, "is_late", "review_score")
        .groupBy(clamped_delay.cast("int").alias("delay_days"))
        .agg(
            count("*").alias("order_count"),
            avg("review_score").alias("avg_review"),
            true_fraction(has_poor_score()).alias("low_score_share"),
        )
    )


def fulfilment_stage_times(summary: DataFrame) -> DataFrame:
    """Compute mean and median hours in each of the `STAGES`, per month, for late and on-time orders."""
    durations = filter_not_null(summary, "is_late").select(
        year_month("purchased_at").alias("order_yearmonth"),
        "is_late",
        *(
            seconds_between(*timestamp_cols).alias(stage)
            for stage, timestamp_cols in STAGES.items()
        ),
    )
    group_cols = ["order_yearmonth", "is_late"]
    stages = durations.unpivot(group_cols, list(STAGES), "stage", "seconds").filter(
        col("seconds") >= 0
    )
    return (
        quantiles.compute_cumulative_counts(stages, [*group_cols, "stage"], "seconds")
        .groupBy(*group_cols, "stage")
        .agg(
            quantiles.value_count().alias("order_count"),
            (quantiles.mean() / SECONDS_PER_HOUR).alias("avg_hours"),
            (quantiles.median() / SECONDS_PER_HOUR).alias("median_hours"),
        )
    )


def open_order_backlog(summary: DataFrame) -> DataFrame:
    """Count open and overdue orders per state at the start of each day.

    Each order emits three deltas (opened, overdue, delivered), however long it stays open.
    The deltas are aggregated by day before computing running totals and expanding to daily rows.
    """
    open_date = _ceil_to_day("purchased_at")
    close_date = _ceil_to_day("delivered_at")
    overdue_date = date_add(to_date("estimated_at"), 1)
    overdue_flag = when(overdue_date < close_date, 1).otherwise(0)

    def build_delta(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("open"),
            overdue_delta.alias("overdue"),
        )

    deltas = array(
        build_delta(open_date, 1, lit(0)),
        build_delta(greatest(open_date, overdue_date), 0, overdue_flag),
        build_delta(close_date, -1, -overdue_flag),
    )
    state_window = Window.partitionBy("state").orderBy("day")
    running_totals = (
        filter_not_null(summary, "customer_state")
        .filter(col("is_delivered") & (open_date < close_date))
        .select(col("customer_state").alias("state"), inline(deltas))
        .groupBy("state", "day")
        .agg(
            F.sum(F.sum("open")).over(state_window).alias("open_orders"),
            F.sum(F.sum("overdue")).over(state_window).alias("overdue_orders"),
            date_sub(lead("day").over(state_window), 1).alias("last_day"),
        )
    )
    return running_totals.filter(col("open_orders") > 0).select(
        "state",
        explode(sequence("day", "last_day")).alias("backlog_date"),
        "open_orders",
        "overdue_orders",
    )


def _ceil_to_day(timestamp_col: str) -> Column:
    """Return the first date that starts at or after `timestamp_col`."""
    day = to_date(timestamp_col)
    return date_add(day, (day.cast("timestamp_ntz") < col(timestamp_col)).cast("int"))


def on_time_target_streaks(summary: DataFrame) -> DataFrame:
    """Find streaks of consecutive purchase months in which a state missed the on-time target."""
    months_below_target = (
        filter_not_null(summary, "is_late", "customer_state")
        .groupBy(
            col("customer_state").alias("state"),
            month_index("purchased_at").alias("month"),
        )
        .agg(count("*").alias("orders"), count_if("is_late").alias("late"))
        .filter(is_below_target(col("orders") - col("late"), col("orders")))
    )
    streak_id = col("month") - row_number().over(
        Window.partitionBy("state").orderBy("month")
    )
    return (
        months_below_target.withColumn("run", streak_id)
        .groupBy("state", "run")
        .agg(
            month_index_to_year_month(F.min("month")).alias("first_month"),
            month_index_to_year_month(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("orders").alias("order_count"),
            F.sum("late").alias("late_count"),
        )
        .drop("run")
    )
