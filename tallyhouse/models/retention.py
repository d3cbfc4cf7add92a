"""Estimate the future revenue lost to late deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    posexplode,
    signum,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import to_cents, safe_log1p
from tallyhouse.functions.times import days
from tallyhouse.models.features import (
    NUMERIC_FEATURES,
    fit_lateness,
    fit_ridge,
    with_order_features,
    with_feature_vector,
)
from tallyhouse.models.satisfaction import NORMAL_975
from tallyhouse.operators.filters import filter_not_null
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.scratch import materialize
from tallyhouse.sources.literals import create_small_df

_SCHEMA = (
    "state string, late_deliveries bigint, watched_late bigint, watched_on_time bigint, "
    "raw_gap_brl double, loss_per_delivery_brl double, pooled_share double, "
    "lost_revenue_brl double, lost_revenue_low_brl double, lost_revenue_high_brl double"
)


def revenue_lost_to_lateness(
    summary: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    horizon_days: int = 180,
) -> DataFrame:
    """Estimate the revenue lost to late deliveries per state, including the null state.

    Spend is observed for `horizon_days` from each estimated delivery date. Late and on-time
    deliveries differ in season, shipping lane, seller, weight, value, payment and customer history.
    A doubly robust estimator adjusts for these confounders with a spend regression and propensity
    odds weights, so it is consistent if either model is correct. Review scores are excluded
    because they mediate the effect of lateness.

    The fraction of spend lost is estimated from deliveries with a complete observation window,
    then applied to the predicted spend of every late delivery, however recent. `pooled_share` is
    the weight of the pooled estimate in a state's result, `raw_gap_brl` is the unadjusted
    difference, and the low and high values bound a 95% interval.
    """
    extra_features = {
        "log_value": zeroifnull(safe_log1p("value_brl")),
        "log_items": log1p("item_count"),
        "log_instalments": zeroifnull(safe_log1p("payment_installments")),
        "years": unix_date(to_date("purchased_at")) / 365,
        "is_first": (col("earlier_orders") == 0).cast("int"),
        "log_earlier_orders": log1p("earlier_orders"),
        "log_recent_orders": log1p("recent_orders"),
        "earlier_late_share": col("earlier_late") / (1 + col("earlier_orders")),
    }
    deliveries = materialize(_with_customer_history(summary, horizon_days))
    is_observed = isnotnull("spend")
    is_late = col("is_late")
    n_late, n_observed = (
        deliveries.filter(is_observed).agg(count_if(is_late), count("*")).first()
    )
    if not 0 < n_late < n_observed:
        return create_small_df(summary.sparkSession, [], _SCHEMA)

    deliveries = deliveries.withColumn("is_training", lit(True))
    enriched = materialize(
        with_order_features(deliveries, items, products, sellers).withColumns(
            extra_features
        )
    )
    outcomes = {
        "spending": when(~is_late, col("spend")),
        "lateness": when(is_observed, is_late.cast("int")),
    }
    encoded = with_feature_vector(
        enriched, [*NUMERIC_FEATURES, *extra_features], outcomes
    )
    encoded = materialize(
        encoded.select("customer_state", "is_late", "spend", "features")
    )
    spend_model = fit_ridge(
        encoded.filter(is_observed & ~is_late), "spend", n_observed - n_late
    )
    propensity_model = fit_lateness(encoded.filter(is_observed), n_observed)

    odds = col("late_probability") / (1 - col("late_probability"))
    scored = propensity_model.transform(spend_model.transform(encoded)).select(
        col("customer_state").alias("state"),
        "is_late",
        "spend",
        greatest("prediction", lit(0.0)).alias("expected"),
        (col("spend") - col("prediction")).alias("surprise"),
        when(is_observed, when(is_late, 1.0).otherwise(odds)).alias("weight"),
    )
    return _shrink_to_pooled_mean(_estimate_state_losses(scored))


def _with_customer_history(summary: DataFrame, horizon_days: int) -> DataFrame:
    """Return late and on-time deliveries with prior customer history and subsequent `spend`.

    A frequent buyer's observation windows overlap, so spend is divided by the customer's number of
    deliveries within one horizon. It is null if the window is incomplete or the customer unknown.
    """
    orders = materialize(summary.filter("is_delivered").drop("review_score"))
    purchased_at = col("purchased_at")
    horizon = days(horizon_days)
    window_end = greatest(purchased_at, col("estimated_at") + horizon)
    # A customer's running totals are sampled at these events. Ties follow the order listed here.
    event_times = {
        "long_ago": purchased_at - horizon,
        "before": purchased_at,
        "purchase": purchased_at,
        "start": greatest(purchased_at, "estimated_at"),
        "end": window_end,
    }
    metrics = {
        "orders": ("purchase", lit(1)),
        "cents": ("purchase", to_cents("value_brl")),
        "late": ("start", col("is_late").cast("int")),
    }

    def when_event(event: str, value: Column) -> Column:
        return when(col("moment") == list(event_times).index(event), value)

    def total_at(event: str, metric: str) -> Column:
        return F.max(when_event(event, col(f"running_{metric}")))

    timeline = (
        filter_not_null(orders, "customer_id")
        .select("*", posexplode(array(*event_times.values())).alias("moment", "time"))
        .withColumns(
            {name: zeroifnull(when_event(*rule)) for name, rule in metrics.items()}
        )
        .select("customer_id", "order_id", "moment", "time", *metrics)
    )
    history = (
        with_running_sums(
            timeline, ["customer_id"], ["time", "moment", "order_id"], list(metrics)
        )
        .groupBy("order_id")
        .agg(
            total_at("before", "orders").alias("earlier_orders"),
            total_at("before", "late").alias("earlier_late"),
            (total_at("before", "orders") - total_at("long_ago", "orders")).alias(
                "recent_orders"
            ),
            ((total_at("end", "cents") - total_at("start", "cents")) / 100).alias(
                "spend"
            ),
        )
    )
    has_ended = window_end <= orders.select(F.max("purchased_at")).scalar()
    return (
        filter_not_null(orders, "is_late")
        .join(history, "order_id", "left")
        .fillna(0, ["earlier_orders", "earlier_late", "recent_orders"])
        .withColumn("spend", when(has_ended, col("spend") / (1 + col("recent_orders"))))
    )


def _estimate_state_losses(deliveries: DataFrame) -> DataFrame:
    """Compute each state's unpooled estimate of the fraction of spend lost, and its precision."""
    is_late = col("is_late")
    weight = col("weight")

    def weighted_mean(value: Column, mask: Column) -> Column:
        return try_divide(F.sum(when(mask, weight * value)), F.sum(when(mask, weight)))

    def inverse_n_eff(mask: Column) -> Column:
        return try_divide(weighted_mean(weight, mask), F.sum(when(mask, weight)))

    spend = col("spend")
    residual = col("surprise")
    baseline = weighted_mean(col("expected"), is_late)
    shortfall = weighted_mean(residual, ~is_late) - weighted_mean(residual, is_late)
    return deliveries.groupBy("state").agg(
        count_if(is_late).alias("late_deliveries"),
        count(when(is_late, spend)).alias("watched_late"),
        count(when(~is_late, spend)).alias("watched_on_time"),
        (avg(when(~is_late, spend)) - avg(when(is_late, spend))).alias("raw_gap_brl"),
        F.sum(when(is_late, col("expected")).otherwise(0)).alias("at_stake"),
        try_divide(shortfall, baseline).alias("own_loss"),
        try_divide(
            baseline * baseline, inverse_n_eff(is_late) + inverse_n_eff(~is_late)
        ).alias("size"),
        F.sum(residual * residual).alias("squares"),
    )


def _shrink_to_pooled_mean(states: DataFrame) -> DataFrame:
    """Shrink each state's loss towards the pooled mean, more strongly for states with less data.

    The between-state variance uses the DerSimonian and Laird (1986) estimator.
    """

    def sum_all(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy())

    size = col("size")
    unpooled = col("own_loss")
    pooled = col("common")
    noise_var = col("noise")
    between_var = col("between")
    n_observed = col("watched_late") + col("watched_on_time")
    exposure = col("at_stake")
    excess = sum_all(size * (unpooled - pooled) ** 2) - noise_var * (
        sum_all(signum(size)) - 1
    )
    tau_sq = try_divide(
        excess, sum_all(size) - try_divide(sum_all(size**2), sum_all(size))
    )
    reliability = zeroifnull(
        try_divide(between_var * size, between_var * size + noise_var)
    )
    loss = pooled + reliability * zeroifnull(unpooled - pooled)
    variance = (1 - reliability) * between_var + (1 - reliability) ** 2 * try_divide(
        noise_var, sum_all(size)
    )
    margin = NORMAL_975 * sqrt(variance)
    return (
        states.withColumn("noise", sum_all(col("squares")) / sum_all(n_observed))
        .withColumn("common", try_divide(sum_all(size * unpooled), sum_all(size)))
        .withColumn("between", greatest(tau_sq, lit(0.0)))
        .select(
            "state",
            "late_deliveries",
            "watched_late",
            "watched_on_time",
            F.round("raw_gap_brl", 2).alias("raw_gap_brl"),
            F.round(try_divide(loss * exposure, "late_deliveries"), 2).alias(
                "loss_per_delivery_brl"
            ),
            F.round(1 - reliability, 4).alias("pooled_share"),
            F.round(loss * exposure, 2).alias("lost_revenue_brl"),
            F.round((loss - margin) * exposure, 2).alias("lost_revenue_low_brl"),
            F.round((loss + margin) * exposure, 2).alias("lost_revenue_high_brl"),
        )
    )
