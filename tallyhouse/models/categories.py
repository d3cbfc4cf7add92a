"""Predict a product's category from its measurements, listing attributes and price."""

import math

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    exp,
    isnotnull,
    lit,
    pandas_udf,
    pmod,
    stddev_pop,
    struct,
    try_divide,
)

from tallyhouse.functions.numbers import safe_log1p
from tallyhouse.operators.cleaning import clean_order_items, clean_products
from tallyhouse.operators.facts import filter_known_category
from tallyhouse.operators.rollups import get_min_per_key
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import (
    PRODUCT_LISTING_COUNT_COLUMNS,
    PRODUCT_MEASUREMENT_COLUMNS,
)

_LISTING_FEATURES = (*PRODUCT_MEASUREMENT_COLUMNS, *PRODUCT_LISTING_COUNT_COLUMNS)
_FEATURES = (*_LISTING_FEATURES, "price")

# The model is broadcast in blocks of about this many categories, at roughly 250 bytes each.
CATEGORIES_PER_BLOCK = 100_000
_SCORES_PER_BATCH = 2_000_000
# A block's best category, its log likelihood, and the block's total likelihood relative to it.
_PREDICTION_SCHEMA = "struct<fit: double, category: string, odds: double>"
# Each category's prior has the global mean and a lower variance than the whole catalog.
# The weights are pseudo-counts, measured in products.
_PRIOR_MEAN_WEIGHT = 0.25
_PRIOR_VARIANCE = 0.3
_PRIOR_VARIANCE_WEIGHT = 4


def impute_categories(
    products: DataFrame, translation: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each product's known category, predicted category and prediction probability.

    The model is Gaussian naive Bayes on log-transformed features, ignoring missing values. It is
    stored as counts and sums, so each product's contribution is subtracted for leave-one-out
    scoring. A prediction that differs from the known category thus suggests a mislabelled product.
    """
    features = _build_product_features(products, translation, items)
    power_sums = [
        [F.sum(col(name) ** power) for name in _FEATURES] for power in (0, 1, 2)
    ]
    class_stats = materialize(
        features.where(isnotnull("known_category"))
        .groupBy("known_category")
        .agg(
            F.count("*").alias("size"),
            array([array(sums) for sums in power_sums]).alias("sums"),
        )
    )
    num_blocks = math.ceil(class_stats.count() / CATEGORIES_PER_BLOCK)
    block_predictions = []
    for block in range(num_blocks):
        if block_rows := class_stats.where(
            pmod(F.hash("known_category"), lit(num_blocks)) == block
        ).collect():
            names, sizes, sums = zip(*sorted(block_rows), strict=True)
            model = (
                np.array(names, object),
                np.array(sizes),
                np.nan_to_num(np.array(sums, float)),
            )
            block_predictions.append(
                _predict_category(products.sparkSession.sparkContext.broadcast(model))
            )

    valid_predictions = F.filter(
        "verdicts", lambda prediction: prediction["odds"].isNotNull()
    )
    best = array_max(valid_predictions)
    total_odds = aggregate(
        valid_predictions,
        lit(0.0),
        lambda acc, x: acc + x["odds"] * exp(x["fit"] - best["fit"]),
    )
    return features.withColumn(
        "verdicts", array(*block_predictions).cast(f"array<{_PREDICTION_SCHEMA}>")
    ).select(
        "product_id",
        "known_category",
        best["category"].alias("predicted_category"),
        F.round(try_divide(lit(1), total_odds), 6).alias("confidence"),
    )


def _build_product_features(
    products: DataFrame, translation: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per product with its known category and standardised features."""
    listings = products.where(isnotnull("product_id")).groupBy("product_id")
    listings = listings.agg(
        *(avg(safe_log1p(name)).alias(name) for name in _LISTING_FEATURES)
    )
    prices = clean_order_items(items).groupBy("product_id")
    prices = prices.agg(avg(safe_log1p("price")).alias("price"))
    labels = filter_known_category(clean_products(products, translation))
    labels = get_min_per_key(labels, "product_id", "category_en").toDF(
        "product_id", "known_category"
    )
    raw_features = materialize(
        listings.join(prices, "product_id", "left").join(labels, "product_id", "left")
    )

    feature_stats = raw_features.select(
        [array(avg(name), stddev_pop(name)) for name in _FEATURES]
    ).first()
    standardised = {
        name: (col(name) - mean) / stddev if stddev else lit(None).cast("double")
        for name, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    }
    return raw_features.withColumns(standardised)


def _predict_category(model: Broadcast) -> Column:
    """Score products against a broadcast block of category names, sizes and power sums (0 to 2).

    The helpers are nested so they are serialized by value and executors need not import them.
    """

    def compute_log_density_coefficients(sums: np.ndarray) -> np.ndarray:
        """Return the coefficients of 1, x and x**2 in each feature's Gaussian log density."""
        count = sums[:, 0]
        total = sums[:, 1]
        sum_squares = sums[:, 2]
        mean = total / (count + _PRIOR_MEAN_WEIGHT)
        scatter = sum_squares - total * mean + _PRIOR_VARIANCE * _PRIOR_VARIANCE_WEIGHT
        precision = (count + _PRIOR_VARIANCE_WEIGHT) / scatter
        constant = (np.log(precision) - precision * mean**2) / 2
        return np.stack([constant, precision * mean, -precision / 2], axis=1)

    def score_batch(labels: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        names, sizes, sums = model.value
        powers = np.nan_to_num(np.stack([~np.isnan(values), values, values**2], axis=1))
        log_scores = np.tensordot(
            powers, compute_log_density_coefficients(sums), ([1, 2], [1, 2])
        ) + np.log(sizes)

        row_idx = np.flatnonzero(pd.Index(labels).isin(names))
        class_idx = np.searchsorted(names, labels[row_idx])
        leave_one_out = (
            powers[row_idx]
            * compute_log_density_coefficients(sums[class_idx] - powers[row_idx])
        ).sum((1, 2))
        with np.errstate(divide="ignore", invalid="ignore"):
            log_scores[row_idx, class_idx] = leave_one_out + np.log(
                sizes[class_idx] - 1
            )
            odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
        best = {
            "fit": log_scores.max(axis=1),
            "category": names[log_scores.argmax(axis=1)],
        }
        return pd.DataFrame({**best, "odds": odds})

    @pandas_udf(_PREDICTION_SCHEMA)
    def predict(labels: pd.Series, features: pd.DataFrame) -> pd.DataFrame:
        num_batches = 1 + len(labels) * len(model.value[0]) // _SCORES_PER_BATCH
        label_batches = np.array_split(labels.to_numpy(object), num_batches)
        feature_batches = np.array_split(features.to_numpy(float), num_batches)
        return pd.concat(
            map(score_batch, label_batches, feature_batches), ignore_index=True
        )

    return predict("known_category", struct(*_FEATURES))
