"""Predict at purchase time how long a delivery will take and whether it will be late."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import true_fraction
from tallyhouse.functions.times import days_between, is_before
from tallyhouse.models.features import (
    NUMERIC_FEATURES,
    fit_lateness,
    fit_ridge,
    with_order_features,
    with_feature_vector,
)
from tallyhouse.scratch import materialize

# Round predictions so that results do not depend on Spark's floating-point summation order.
_DECIMALS = 6


def predict_log_durations(
    summary: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return every order with `expected`, the predicted log1p of its delivery days.

    The regression is trained only on orders purchased before `cutoff`. If none of them were
    delivered, the prediction falls back to the shop's own estimate.
    """
    delivery_days = days_between("purchased_at", "delivered_at")
    orders = materialize(
        summary.select(
            "order_id",
            "customer_state",
            "payment_type",
            "purchased_at",
            "approved_at",
            "shipped_at",
            "estimated_at",
            "is_late",
            when(col("is_delivered") & (delivery_days >= 0), delivery_days).alias(
                "actual_days"
            ),
            is_before("purchased_at", cutoff).alias("is_training"),
        )
    )
    orders = materialize(with_order_features(orders, items, products, sellers))
    orders = orders.withColumn(
        "log_days", when(col("is_training"), log1p("actual_days"))
    )
    if not (num_training_rows := orders.filter(isnotnull("log_days")).count()):
        return orders.withColumn("expected", col("log_promised_days"))
    output_cols = [
        "order_id",
        "is_training",
        "is_late",
        "actual_days",
        "log_promised_days",
    ]
    encoded = with_feature_vector(orders, NUMERIC_FEATURES, {"days": col("log_days")})
    encoded = materialize(encoded.select(*output_cols, "log_days", "features"))
    model = fit_ridge(
        encoded.filter(isnotnull("log_days")), "log_days", num_training_rows
    )
    return model.transform(encoded).select(
        *output_cols, col("prediction").alias("expected")
    )


def predict_delivery_days(
    durations: DataFrame, service_level: float = 0.9
) -> DataFrame:
    """Predict median and promised delivery days for holdout orders from `predict_log_durations`.

    The promise adds a margin that would have covered `service_level` of the training orders.
    """
    # Rounding leaves a few thousand distinct residuals, which keeps exact percentiles cheap.
    residual = F.round(log1p("actual_days") - col("expected"), 3)
    margins = (
        durations.filter("is_training")
        .agg(percentile(residual, [0.5, service_level]))
        .first()[0]
    )
    median_margin, promise_margin = margins or (0.0, 0.0)

    def to_days(margin: float) -> Column:
        return F.round(greatest(expm1(col("expected") + margin), lit(0.0)), _DECIMALS)

    return durations.filter(~col("is_training")).select(
        "order_id",
        "actual_days",
        to_days(median_margin).alias("predicted_days"),
        to_days(max(median_margin, promise_margin)).alias("promise_days"),
    )


def predict_lateness(durations: DataFrame) -> DataFrame:
    """Predict the probability of late delivery for holdout orders from `predict_log_durations`.

    A logistic regression maps the slack between promised and expected time to a probability.
    The prior is 0.5, which is also the fallback when there are no training orders.
    """
    has_promise = col("log_promised_days") > 0
    slack = when(has_promise, col("log_promised_days") - col("expected"))
    training = durations.filter(col("is_training") & isnotnull("is_late"))
    num_training_rows, mean_slack = training.agg(
        count("*"), zeroifnull(avg(slack))
    ).first()

    def with_features(orders: DataFrame) -> DataFrame:
        imputed = orders.withColumn("slack", coalesce(slack, lit(mean_slack)))
        assembler = VectorAssembler(
            inputCols=["slack", "expected"], outputCol="features"
        )
        return assembler.transform(imputed)

    holdout = durations.filter(~col("is_training"))
    if num_training_rows:
        holdout = fit_lateness(with_features(training), num_training_rows).transform(
            with_features(holdout)
        )
    else:
        holdout = holdout.withColumn("late_probability", lit(0.5))
    probability = F.round("late_probability", _DECIMALS).alias("late_probability")
    return holdout.select("order_id", "is_late", probability)


def evaluate_delivery_days(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error in days and the share of promises met on labelled orders."""
    return (
        predictions.agg(
            avg(F.abs(col("actual_days") - col("predicted_days"))).alias(
                "mean_error_days"
            ),
            true_fraction(col("actual_days") <= col("promise_days")).alias(
                "promises_kept"
            ),
        )
        .first()
        .asDict()
    )


def evaluate_lateness(predictions: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC, the mean predicted probability and the observed late rate."""
    labelled = predictions.select(
        col("is_late").cast("double").alias("label"), "late_probability"
    )
    labelled = labelled.dropna()
    late_share, mean_probability = labelled.agg(
        avg("label"), avg("late_probability")
    ).first()
    auc = None
    if late_share is not None and 0 < late_share < 1:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="late_probability"
        ).evaluate(labelled)
    return {
        "roc_area": auc,
        "mean_probability": mean_probability,
        "late_share": late_share,
    }
