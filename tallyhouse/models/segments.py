"""Cluster customers by recency, frequency and spend."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "spend_brl")


def segment_customers(
    customers: DataFrame, n_segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Add `segment` to the output of `reports.customers.compute_customer_metrics`.

    Segments are numbered by ascending mean spend. k-means runs on the standardised logarithms of
    the three RFM metrics. It can converge to a poor local optimum, so the best of several runs
    is used.
    """
    logs = [log1p(greatest(col(name), lit(0))) for name in _RFM_COLUMNS]
    stats = customers.select([array(avg(log), stddev_pop(log)) for log in logs]).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", lit(1))
    z_scores = [
        (log - mean) / stddev if stddev else lit(0.0)
        for log, (mean, stddev) in zip(logs, stats, strict=True)
    ]
    scaled = customers.withColumn("point", array(z_scores))
    features = array_to_vector("point")
    points = materialize(
        scaled.groupBy("point").count().withColumn("features", features)
    )

    # One initialisation step per centre finds all clusters, even at very different distances.
    n_clusters = min(n_segments, points.count())
    params = {"k": n_clusters, "initSteps": n_clusters, "maxIter": 100, "tol": 0.005}

    def fit(seed: int) -> KMeansModel:
        return KMeans(weightCol="count", seed=seed, **params).fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return -len(model.clusterCenters()), model.summary.trainingCost

    model = min(
        run_concurrently(customers.sparkSession, fit, range(restarts)),
        key=selection_key,
    )
    clustered = model.transform(scaled.withColumn("features", features))
    mean_spends = clustered.groupBy("prediction").avg("spend_brl").collect()
    by_spend = [
        cluster for cluster, _ in sorted(mean_spends, key=lambda row: (row[1], row[0]))
    ]
    segment = array_position(lit(by_spend), col("prediction")).cast("int")
    return clustered.select(*customers.columns, segment.alias("segment"))
