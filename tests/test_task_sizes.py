"""Tests that skewed keys are split across tasks of bounded size without changing the results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.models import recommendations, tastes
from tallyhouse.sources.literals import create_small_df
from tests.support import assert_same_rows, shuffles, collect_tuples


@pytest.fixture
def purchases(spark):
    """Return skewed purchases: 200 customers each buy the same best seller and three random products."""
    rng = random.Random(2)
    pairs = [
        (f"c{customer}", f"p{product}")
        for customer in range(200)
        for product in (0, *rng.sample(range(1, 60), 3))
    ]
    return create_small_df(spark, pairs, "customer_id string, product_id string")


def count_rows_per_partition(df):
    return Counter(
        partition_id
        for (partition_id,) in collect_tuples(df.select(spark_partition_id()))
    )


def test_candidates_for_skewed_join_key_are_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", 100)
    requests_df = spark.range(0, 500, 1, 1).selectExpr(
        "id AS customer_id", "'all' AS shelf", "0 AS owned", "10 AS depth"
    )
    ranked_products_df = spark.range(1, 99).selectExpr(
        "'all' AS shelf", "id AS product_id", "id AS place", "1 / id AS appeal"
    )
    partition_sizes = count_rows_per_partition(
        recommendations._generate_candidates(requests_df, ranked_products_df, 50)
    )
    assert partition_sizes.total() == 5000 and max(partition_sizes.values()) < 700


def test_splitting_skewed_product_does_not_change_taste_groups(purchases, monkeypatch):
    expected = collect_tuples(tastes.taste_groups(purchases, groups=3, sweeps=2))
    monkeypatch.setattr(tastes, "PURCHASES_PER_TASK", 40)
    assert len(expected) == 60
    assert_same_rows(
        collect_tuples(tastes.taste_groups(purchases, groups=3, sweeps=2)), expected
    )


def test_beliefs_are_shuffled_once_without_derived_columns(purchases):
    edges_df = purchases.withColumn("belief", lit([0.5, 0.5]))
    with_totals_df = tastes._with_totals(edges_df, "product_id", [0.5, 0.5], None, 8)
    assert shuffles(with_totals_df) == [({"customer_id", "product_id", "belief"}, 800)]


def test_category_ranking_scales_partitions_with_candidate_count(
    purchases, monkeypatch
):
    groups_df = purchases.selectExpr(
        "product_id", "right(product_id, 1) AS group"
    ).distinct()
    expected = collect_tuples(recommendations.recommend(purchases, groups_df))
    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", 300)
    actual_df = recommendations.recommend(purchases, groups_df)
    assert_same_rows(collect_tuples(actual_df), expected)
    assert max(count_rows_per_partition(actual_df).values()) < len(expected) / 10
