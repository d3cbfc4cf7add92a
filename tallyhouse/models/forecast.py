"""Forecast monthly revenue per category from a shared trend and seasonality."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import month_index, month_index_to_year_month
from tallyhouse.operators.facts import filter_known_category, filter_delivered
from tallyhouse.reports.revenue import PEAK_MONTHS, revenue_cents
from tallyhouse.scratch import materialize

# Units sold in peak months at which a category's observed peak share gets 50% weight.
_PRIOR_UNITS = 100
_FITTING_PASSES = 10
# The fitted model gets 9% weight after nine months, 50% after twelve and 96% after eighteen.
_CREDIBILITY_STEEPNESS = 8


def forecast_revenue(facts: DataFrame, first_month: date, horizon: int) -> DataFrame:
    """Forecast revenue for `horizon` months from `first_month`, using only earlier purchases.

    Individual categories are too noisy to fit separate trends. Instead, total revenue is forecast
    and allocated top-down by each category's historical peak and off-peak shares. `actual_usd`
    holds the observed revenue.
    """
    start_month = first_month.year * 12 + first_month.month - 1
    totals = materialize(
        filter_known_category(filter_delivered(facts))
        .groupBy(
            col("category_en").alias("category"),
            month_index("order_purchase_timestamp").alias("month"),
        )
        .agg(revenue_cents(), count("*").alias("units"))
    )
    category_history = totals.filter(col("month") < start_month)
    total_history = dict(
        category_history.groupBy("month").agg(F.sum("cents")).collect()
    )
    total_forecast_cents = lit(project_total(total_history, start_month, horizon))

    forecasts = (
        _category_shares(category_history)
        .select("*", posexplode(total_forecast_cents).alias("ahead", "shop_cents"))
        .withColumn("month", col("ahead") + start_month)
    )
    share = when(_is_peak_month(), col("peak_share")).otherwise(col("other_share"))
    return forecasts.join(totals, ["category", "month"], "left").select(
        "category",
        month_index_to_year_month("month").alias("order_yearmonth"),
        (zeroifnull("cents") / 100).alias("actual_usd"),
        (greatest(F.round(share * col("shop_cents")), lit(0.0)) / 100).alias(
            "forecast_usd"
        ),
    )


def project_total(
    history: dict[int, int], start_month: int, horizon: int
) -> list[float]:
    """Extrapolate totals, keyed by month index, with a linear trend and multiplicative seasonality.

    Trend and seasonality are only separable once calendar months repeat, so the forecast shifts
    smoothly from the historical mean to the fitted model as the history grows past a year.
    """
    past = np.arange(min(history, default=start_month), start_month)
    future = np.arange(start_month, start_month + horizon)
    totals = np.array([max(history.get(month, 0), 0) for month in past], dtype=float)
    if not totals.any():
        return [0.0] * horizon
    seasonality = np.ones(12)
    observed_months = np.unique(past % 12)
    for _ in range(_FITTING_PASSES):
        design_matrix = seasonality[past % 12, None] * np.vander(past - start_month, 2)
        trend_coeffs = np.linalg.lstsq(design_matrix, totals, rcond=None)[0]
        trend = np.maximum(
            np.polyval(trend_coeffs, past - start_month), totals.mean() / 100
        )
        seasonality[observed_months] = (
            np.bincount(past % 12, totals)[observed_months]
            / np.bincount(past % 12, trend)[observed_months]
        )
    fitted = np.maximum(
        np.polyval(trend_coeffs, future - start_month) * seasonality[future % 12], 0
    )
    credibility = 1 / (1 + (12 / len(past)) ** _CREDIBILITY_STEEPNESS)
    return (credibility * fitted + (1 - credibility) * totals.mean()).tolist()


def _is_peak_month() -> Column:
    return (col("month") % 12 + 1).isin(*PEAK_MONTHS)


def _category_shares(category_history: DataFrame) -> DataFrame:
    """Return each category's off-peak revenue share and its peak share, shrunk towards off-peak."""

    def compute_share(condition: Column) -> Column:
        category_cents = zeroifnull(F.sum(when(condition, col("cents"))))
        return try_divide(
            category_cents, F.sum(category_cents).over(Window.partitionBy())
        )

    peak_units = zeroifnull(F.sum(when(_is_peak_month(), col("units"))))
    credibility = peak_units / (peak_units + _PRIOR_UNITS)
    peak = compute_share(_is_peak_month())
    off_peak = compute_share(~_is_peak_month())
    return category_history.groupBy("category").agg(
        coalesce(off_peak, peak).alias("other_share"),
        coalesce(
            credibility * peak + (1 - credibility) * off_peak, off_peak, peak
        ).alias("peak_share"),
    )
