"""Build features for linear models from the order data available at purchase time."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline,
    isnotnull,
    lit,
    log,
    month,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.numbers import safe_log1p
from tallyhouse.functions.times import days_between
from tallyhouse.operators.joins import attach
from tallyhouse.operators.rollups import get_min_per_key
from tallyhouse.scratch import materialize

NUMERIC_FEATURES = (
    "log_promised_days",
    "log_weight",
    "log_sellers",
    "remote_share",
    "slowest_seller",
)

# Pseudo-count, in orders, that shrinks seller and categorical effects towards the global mean.
PRIOR_ORDERS = 5
CATEGORICAL_FEATURES = (
    "month",
    "paid_by",
    "to",
    "has_estimate",
    "has_weight",
    "from",
    "lane",
)
_FOLDS = 10


def with_order_features(
    orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add `NUMERIC_FEATURES` and `traits` to order summary rows that have an `is_training` flag.

    `traits` holds categorical features such as month, payment method, states and shipping lanes.
    `slowest_seller` compares sellers by their handling time on training orders, excluding the
    current order to avoid target leakage.
    """
    log_handling_days = safe_log1p(days_between("approved_at", "shipped_at"))
    handling_times = orders.filter("is_training").select(
        "order_id", log_handling_days.alias("handling")
    )
    weights = get_min_per_key(products, "product_id", "product_weight_g")
    shipments = materialize(
        attach(items.filter(isnotnull("order_id")), weights, "product_id")
        .groupBy("order_id", "seller_id")
        .agg(F.max(safe_log1p("product_weight_g")).alias("log_weight"))
        .transform(attach, handling_times, "order_id")
    )

    seller_stats = shipments.groupBy("seller_id").agg(
        F.sum("handling").alias("all_handling"), F.count("handling").alias("all_orders")
    )
    seller_states = get_min_per_key(sellers, "seller_id", "seller_state")
    seller_stats = seller_stats.join(seller_states, "seller_id", "left")
    other_orders = col("all_orders") - isnotnull("handling").cast("int")
    other_handling = col("all_handling") - zeroifnull("handling")
    seller_effect = (other_handling - other_orders * col("usual")) / (
        other_orders + PRIOR_ORDERS
    )
    per_order = (
        attach(shipments, seller_stats, "seller_id")
        .withColumn("usual", shipments.select(avg("handling")).scalar())
        .groupBy("order_id")
        .agg(
            F.max("log_weight").alias("log_weight"),
            log(F.count("*")).alias("log_sellers"),
            F.max(seller_effect).alias("slowest_seller"),
            collect_set("seller_state").alias("origins"),
        )
    )

    origins = coalesce("origins", array().cast("array<string>"))
    out_of_state_origins = array_except(origins, array("customer_state"))
    log_promised_days = safe_log1p(days_between("purchased_at", "estimated_at"))
    categorical_features = concat(
        array(
            _categorical_feature("month", month("purchased_at")),
            _categorical_feature("paid by", "payment_type"),
            _categorical_feature("to", "customer_state"),
            _categorical_feature("has estimate", log_promised_days.isNotNull()),
            _categorical_feature("has weight", isnotnull("log_weight")),
        ),
        transform(origins, lambda origin: _categorical_feature("from", origin)),
        transform(
            origins,
            lambda origin: _categorical_feature("lane", origin, "customer_state"),
        ),
    )
    derived_cols = {
        "traits": categorical_features,
        "log_promised_days": log_promised_days,
        "remote_share": try_divide(size(out_of_state_origins), size(origins)),
    }
    joined = orders.join(per_order, "order_id", "left").withColumns(derived_cols)
    return joined.drop("origins").fillna(0, list(NUMERIC_FEATURES))


def _categorical_feature(kind: str, *values: Column | str) -> Column:
    return struct(lit(kind).alias("kind"), concat_ws("=", *values).alias("value"))


def with_feature_vector(
    orders: DataFrame, numeric_cols: Sequence[str], targets: Mapping[str, Column]
) -> DataFrame:
    """Add a `features` vector of `numeric_cols` and target-encoded categorical features.

    `orders` is the materialized output of `with_order_features`. Every categorical value, however
    rare, is encoded as its orders' mean deviation from each target's mean, smoothed by
    `PRIOR_ORDERS`. Encodings are joined by key and averaged per feature kind to keep the vector
    short. A target is null on rows that must not be trained on. Encodings are computed
    out-of-fold, since a rare value would otherwise leak its own order's target.
    """
    means = orders.agg(
        *(zeroifnull(avg(target)) for target in targets.values())
    ).first()
    centered_targets = {
        name: targets[name] - mean for name, mean in zip(targets, means, strict=True)
    }
    has_target = coalesce(*targets.values()).isNotNull()
    fold = when(has_target, pmod(xxhash64("order_id"), lit(_FOLDS))).otherwise(_FOLDS)
    exploded = orders.withColumns({**centered_targets, "fold": fold}).select(
        "order_id", "fold", *centered_targets, inline("traits")
    )

    def sum_out_of_fold(fold_total: Column) -> Column:
        return F.sum(fold_total).over(Window.partitionBy("kind", "value")) - fold_total

    def target_encode(name: str) -> Column:
        total = sum_out_of_fold(zeroifnull(F.sum(name)))
        count = sum_out_of_fold(F.count(name))
        return (total / (count + PRIOR_ORDERS)).alias(name)

    join_keys = ["kind", "value", "fold"]
    per_kind = {
        f"{name}_by_{kind}": avg(when(col("kind") == kind, col(name)))
        for name in targets
        for kind in CATEGORICAL_FEATURES
    }
    encodings = (
        attach(
            exploded.drop(*centered_targets),
            exploded.groupBy(join_keys).agg(*map(target_encode, targets)),
            *join_keys,
        )
        .groupBy("order_id")
        .agg(*(mean.alias(name) for name, mean in per_kind.items()))
    )
    encoded = orders.join(encodings, "order_id", "left").fillna(0, list(per_kind))
    return VectorAssembler(
        inputCols=[*numeric_cols, *per_kind], outputCol="features"
    ).transform(encoded)


def fit_ridge(
    training: DataFrame, label_col: str, num_rows: int
) -> LinearRegressionModel:
    """Fit a ridge regression of `label_col` on `features` in a single pass."""
    regression = LinearRegression(
        labelCol=label_col, solver="normal", regParam=PRIOR_ORDERS / num_rows
    )
    return regression.fit(training)


def fit_lateness(
    training: DataFrame, num_rows: int
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression of `is_late` on `features` that outputs `late_probability`.

    Iteratively reweighted least squares needs a few passes over the data, where gradient methods
    need dozens. Labels are smoothed with a pseudo-count of 0.5 per class, which prevents
    overconfidence on small samples, even single-class ones, and barely affects large samples.
    """
    regression = GeneralizedLinearRegression(
        family="binomial",
        predictionCol="late_probability",
        regParam=PRIOR_ORDERS / num_rows,
        tol=1e-4,
    )
    smoothed_label = (col("is_late").cast("double") * num_rows + 0.5) / (num_rows + 1)
    return regression.fit(training.withColumn("label", smoothed_label))
