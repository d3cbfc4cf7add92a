"""Model the effects of lateness, delivery time, freight, order size and seller on review scores."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    floor,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.times import days_between
from tallyhouse.operators.filters import filter_not_null
from tallyhouse.operators.joins import attach
from tallyhouse.operators.rollups import review_rollup
from tallyhouse.operators.solver import solve_pooled_system
from tallyhouse.scratch import materialize
from tallyhouse.sources.literals import create_small_df

# The 97.5% quantiles of the normal distribution, and of Student's t for low degrees of freedom.
NORMAL_975 = 1.959964
_T_CRITICAL_975 = {1: 12.706, 2: 4.303, 3: 3.182, 4: 2.776}


def late_review_gap(summary: DataFrame) -> DataFrame:
    """Compute on-time minus late mean score per state, with Welch's 95% confidence interval."""

    def compute_moments(mask: Column) -> tuple[Column, Column, Column]:
        # Scores have one decimal, so summing integer tenths is exact and deterministic.
        tenths = when(mask, rint(col("review_score") * 10).cast("bigint"))
        count = F.count(tenths)
        mean = try_divide(F.sum(tenths), count) / 10
        variance = greatest(
            try_divide(F.sum(tenths * tenths), count) / 100 - mean**2, lit(0.0)
        )
        return count, mean, try_divide(variance, count - 1)

    on_time_orders, on_time_mean, on_time_variance = compute_moments(~col("is_late"))
    late_orders, late_mean, late_variance = compute_moments(col("is_late"))
    dof_denominator = try_divide(
        on_time_variance**2, on_time_orders - 1
    ) + try_divide(late_variance**2, late_orders - 1)
    states = (
        filter_not_null(summary, "is_late", "review_score", "customer_state")
        .groupBy(col("customer_state").alias("state"))
        .agg(
            on_time_orders.alias("on_time_orders"),
            late_orders.alias("late_orders"),
            (on_time_mean - late_mean).alias("gap"),
            (on_time_variance + late_variance).alias("variance"),
            dof_denominator.alias("unsteadiness"),
        )
        .filter(least("on_time_orders", "late_orders") >= 2)
    )
    dof = greatest(try_divide(col("variance") ** 2, "unsteadiness"), lit(1.0))
    margin = _t_critical_975(dof) * sqrt("variance")
    bounds = {"gap_low": col("gap") - margin, "gap_high": col("gap") + margin}
    return states.withColumns(bounds).drop("variance", "unsteadiness")


def _t_critical_975(dof: Column) -> Column:
    """Return the 97.5% t quantile: by lookup for low `dof`, otherwise by Fisher's expansion."""
    z = NORMAL_975
    expansion = z + (z**3 + z) / 4 / dof + (5 * z**5 + 16 * z**3 + 3 * z) / 96 / dof**2
    lookups = [when(floor(dof) == n, value) for n, value in _T_CRITICAL_975.items()]
    return coalesce(*lookups, expansion)


def fit_score_regression(summary: DataFrame) -> DataFrame:
    """Fit OLS on review scores and return coefficients (stars per unit) with standard errors.

    A single aggregation computes the means and covariances; only these summary statistics are
    collected to the driver. Coefficients are null if they are not identifiable.
    """
    terms = {
        "is_late": col("is_late").cast("double"),
        "delivery_days": days_between("purchased_at", "delivered_at"),
        "freight_share": col("freight_brl") / col("value_brl"),
        "item_count": col("item_count").cast("double"),
    }
    names = [*terms, "review_score"]
    orders = filter_not_null(summary, "is_late", "review_score").filter(
        (col("value_brl") > 0) & (col("delivered_at") >= col("purchased_at"))
    )
    covariances = [
        covar_pop(*sorted((row, column))) for row in names for column in names
    ]
    count, means, flat_covariances = (
        orders.withColumns(terms)
        .agg(F.count("*"), array([avg(name) for name in names]), array(covariances))
        .first()
    )
    estimates = _solve_least_squares(count, means, flat_covariances)
    rows = [
        (term, *fit, count)
        for term, fit in zip(["intercept", *terms], estimates, strict=True)
    ]
    schema = "term string, coefficient double, std_error double, order_count bigint"
    return create_small_df(summary.sparkSession, rows, schema)


def _solve_least_squares(count: int, means: list, covariances: list) -> list[tuple]:
    """Return (coefficient, standard error) for the intercept and each term.

    The outcome must be the last variable in `means` and `covariances`.
    """
    n_params = len(means)
    if count <= n_params:
        return [(None, None)] * n_params
    cov = np.reshape(covariances, (n_params, n_params))
    cov_xx = cov[:-1, :-1]
    cov_xy = cov[:-1, -1]
    mean_x = np.array(means[:-1])
    if np.linalg.matrix_rank(cov_xx) < n_params - 1:
        return [(None, None)] * n_params
    inverse = np.linalg.inv(cov_xx)
    slopes = inverse @ cov_xy
    error_scale = max(cov[-1, -1] - slopes @ cov_xy, 0.0) / (count - n_params)
    coefficients = np.append(means[-1] - slopes @ mean_x, slopes)
    std_errors = np.sqrt(
        error_scale * np.append(1 + mean_x @ inverse @ mean_x, np.diag(inverse))
    )
    return list(zip(coefficients.tolist(), std_errors.tolist(), strict=True))


def estimate_seller_effects(
    items: DataFrame, reviews: DataFrame, penalty: float = 5, max_error: float = 0.002
) -> DataFrame:
    """Return each seller's mean review score, both raw and adjusted for product effects.

    A ridge regression fits one effect per seller and per product. Product effects are eliminated
    by substitution, leaving one equation per seller. Each equation's tolerance is the change
    caused by shifting all seller effects by `max_error`, so no effect's error exceeds `max_error`.
    """
    observations = (
        items.select("order_id", "seller_id", "product_id").dropna().distinct()
    )
    offers = materialize(
        attach(observations, review_rollup(reviews), "order_id", how="inner")
        .groupBy("seller_id", "product_id")
        .agg(F.count("*").alias("sales"), F.sum("review_score").alias("stars"))
    )
    sales, score_sum = F.sum("sales"), F.sum("stars")
    global_mean = lit(offers.agg(score_sum / sales).first()[0]).cast("double")
    products = offers.groupBy("product_id").agg(
        (sales + penalty).alias("support"),
        ((score_sum - sales * global_mean) / (sales + penalty)).alias("product_effect"),
    )
    offers = materialize(attach(offers, products, "product_id"))

    node = col("seller_id").alias("node")
    residual = col("stars") - col("sales") * (global_mean + col("product_effect"))
    equations = offers.groupBy(node).agg(
        sales.alias("observations"),
        (score_sum / sales).alias("raw_score"),
        (sales + float(penalty)).alias("own"),
        F.sum(residual).alias("target"),
        (max_error * penalty * (1 + F.sum(col("sales") / col("support")))).alias(
            "tolerance"
        ),
    )
    weight = col("sales") / sqrt("support")
    links = offers.select(node, col("product_id").alias("pool"), weight.alias("weight"))
    return solve_pooled_system(equations, links).select(
        col("node").alias("seller_id"),
        "observations",
        "raw_score",
        (global_mean + col("value")).alias("adjusted_score"),
    )
