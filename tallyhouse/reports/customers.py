"""Customer reports: cohort retention, RFM scoring and repurchase rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    to_date,
    when,
    year,
)

from tallyhouse.functions.numbers import sum_cents
from tallyhouse.functions.times import (
    days,
    days_between,
    month_index,
    month_index_to_year_month,
)
from tallyhouse.operators.filters import filter_not_null
from tallyhouse.operators.ordered import as_of_join
from tallyhouse.operators.quantiles import compute_cumulative_counts
from tallyhouse.scratch import materialize

NUM_RFM_GRADES = 5


def _get_delivered_purchases(summary: DataFrame) -> DataFrame:
    return filter_not_null(summary.filter("is_delivered"), "customer_id")


def cohort_retention(summary: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first-purchase month."""
    active_months = (
        _get_delivered_purchases(summary)
        .groupBy("customer_id", month_index("purchased_at").alias("month"))
        .agg(sum_cents("value_brl").alias("cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    active_count = count("*")
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max(active_count).over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", month_index_to_year_month("cohort"))
        .groupBy("cohort_month", (col("month") - col("cohort")).alias("month_offset"))
        .agg(
            active_count.alias("active_customers"),
            cohort_size.alias("cohort_size"),
            (active_count / cohort_size).alias("retention"),
            (F.sum("cents") / 100).alias("revenue_brl"),
        )
    )


def compute_customer_metrics(summary: DataFrame) -> DataFrame:
    """Compute recency in days, order count and spend per customer from delivered orders."""
    customers = materialize(
        _get_delivered_purchases(summary)
        .groupBy("customer_id")
        .agg(
            to_date(F.max("purchased_at")).alias("last_day"),
            count("*").alias("order_count"),
            (sum_cents("value_brl") / 100).alias("spend_brl"),
        )
    )
    reference_date = customers.select(F.max("last_day")).scalar()
    recency = datediff(reference_date, "last_day").alias("recency_days")
    return customers.select("customer_id", recency, "order_count", "spend_brl")


def customer_rfm(summary: DataFrame) -> DataFrame:
    """Score each metric from `compute_customer_metrics` from 1 to 5 by percentile rank.

    Scores depend on the share of customers with a strictly worse value. The exact thresholds
    (at most 15) are computed from histograms, which avoids sorting the customers.
    """
    customers = compute_customer_metrics(summary)
    metrics = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("order_count").cast("double"),
        "m_score": col("spend_brl"),
    }
    values = customers.select([metric.alias(name) for name, metric in metrics.items()])
    count_below = col("running_count") - col("count")
    thresholds = (
        compute_cumulative_counts(
            values.unpivot([], list(metrics), "score", "merit"), ["score"], "merit"
        )
        .groupBy(
            "score",
            floor(count_below * NUM_RFM_GRADES / col("total_count")).alias("steps_up"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = [
            when(metrics[name] >= threshold.lowest, threshold.steps_up + 1)
            for threshold in thresholds
            if threshold.score == name
        ]
        return array_max(array(lit(1), *candidate_scores))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def repurchase_after_late(summary: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute the repurchase rate and mean days to the next order for late and on-time deliveries.

    Deliveries without a full observation window of `window_days` are excluded.
    """
    orders = materialize(
        summary.select(
            "order_id", "customer_id", "purchased_at", "delivered_at", "is_late"
        )
    )
    window_end = col("delivered_at") + days(window_days)
    last_purchase = orders.select(F.max("purchased_at")).scalar()
    eligible_orders = filter_not_null(orders, "customer_id", "is_late").filter(
        window_end <= last_purchase
    )
    purchases = filter_not_null(orders, "customer_id").groupBy(
        "customer_id", col("purchased_at").alias("next_at")
    )

    # An order with delivered_at < purchased_at can match itself in the as-of join. Also search
    # forward from purchased_at, and ignore matches where it is the only order at that timestamp.
    lookup_times = array("delivered_at", greatest("delivered_at", "purchased_at"))
    lookups = eligible_orders.withColumn("after", explode(array_distinct(lookup_times)))
    matches = as_of_join(
        lookups,
        purchases.count(),
        "after",
        "next_at",
        ["customer_id"],
        forward=True,
        strict=True,
    )
    is_other_order = (col("next_at") != col("purchased_at")) | (col("count") > 1)
    is_repurchase = is_other_order & (col("next_at") <= window_end)
    return (
        matches.groupBy("order_id", year("purchased_at").alias("order_year"), "is_late")
        .agg(
            F.min(when(is_repurchase, days_between("delivered_at", "next_at"))).alias(
                "wait"
            )
        )
        .groupBy("order_year", "is_late")
        .agg(
            count("*").alias("order_count"),
            count("wait").alias("followed_count"),
            (count("wait") / count("*")).alias("followed_share"),
            avg("wait").alias("avg_days_to_next"),
        )
    )
