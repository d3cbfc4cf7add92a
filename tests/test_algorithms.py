"""Compare the skew-safe algorithms with brute-force results on groups that span many range slices."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit

from tallyhouse.operators import baskets, quantiles
from tallyhouse.operators.batches import split_into_ordered_batches
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.history import build_status_history
from tallyhouse.operators.ordered import (
    SLICE_COLUMN,
    as_of_join,
    with_range_slices,
    with_running_sums,
)
from tallyhouse.reports.affinity import (
    compute_product_pagerank,
    cluster_product_families,
)
from tallyhouse.sources import tables
from tallyhouse.sources.literals import create_small_df
from tests.samples import records
from tests.support import assert_same_rows, make_df, collect_tuples

GROUP_KEYS = ["hot"] * 6 + ["a", "z", None]
ORDER_PRODUCTS_SCHEMA = "order_id string, product_id string"


@pytest.fixture
def chance():
    return random.Random(3)


def test_skewed_group_is_split_into_multiple_slices(spark, many_slices):
    df = spark.range(1000).withColumn("g", lit("hot"))
    slice_sizes = (
        with_range_slices(df, ["g"], ["id"]).groupBy(SLICE_COLUMN).count().collect()
    )
    assert max(row["count"] for row in slice_sizes) < 250


def test_running_sums(spark, many_slices, chance):
    rows = [
        (chance.choice(GROUP_KEYS), position, chance.randint(-9, 9))
        for position in range(400)
    ]
    expected = []
    for group in set(GROUP_KEYS):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(group_rows, sums, strict=True)
        ]
    df = create_small_df(spark, rows, "g string, place int, n int")
    assert_same_rows(
        collect_tuples(with_running_sums(df, ["g"], [desc("place")], ["n"])), expected
    )


def test_exact_quantiles(spark, many_slices, chance):
    rows = [
        (chance.choice(GROUP_KEYS), float(chance.randrange(80))) for _ in range(400)
    ]
    rows += [("one", 7.0), ("two", 1.0), ("two", 2.0)]
    expected = []
    for group in {row[0] for row in rows}:
        values = sorted(value for key, value in rows if key == group)
        p90 = values[-(-90 * len(values) // 100) - 1]
        expected.append(
            (group, statistics.median(values), statistics.mean(values), p90)
        )
    df = create_small_df(spark, [*rows, ("one", None)], "g string, x double")
    agg_exprs = quantiles.median(), quantiles.mean(), quantiles.percentile(90)
    result_df = (
        quantiles.compute_cumulative_counts(df, ["g"], "x").groupBy("g").agg(*agg_exprs)
    )
    assert_same_rows(collect_tuples(result_df), expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(spark, many_slices, chance, forward, strict):
    def make_events(count):
        return [
            (
                chance.choice(GROUP_KEYS),
                chance.choice([20, chance.randrange(40)]),
                event_id,
            )
            for event_id in range(count)
        ]

    left, right = make_events(300), make_events(30)
    expected = []
    for group, left_ts, event_id in left:
        gaps = [
            ((right_ts - left_ts) * (1 if forward else -1), right_ts, x)
            for g, right_ts, x in right
            if g == group
        ]
        candidates = [(right_ts, x) for gap, right_ts, x in gaps if gap >= strict]
        nearest = (min if forward else max)(candidates, default=(None, None))
        expected.append((group, left_ts, event_id, *nearest))
    input_dfs = (
        create_small_df(spark, left, "g string, t int, number int"),
        create_small_df(spark, right, "g string, at int, x int"),
    )
    assert_same_rows(
        collect_tuples(as_of_join(*input_dfs, "t", "at", ["g"], forward, strict)),
        expected,
    )


@pytest.mark.parametrize("steadiness", [1, 90])
def test_status_history(spark, many_slices, chance, steadiness):
    statuses = [chance.choice(["open", "sent", None]) for _ in range(400)]
    start = datetime(2018, 1, 1)
    updates = [
        (
            i,
            start + timedelta(i // 3),
            chance.choice(GROUP_KEYS),
            statuses[i // steadiness],
        )
        for i in range(400)
    ]
    expected = []
    for order_id in set(GROUP_KEYS) - {None}:
        order_updates = [row for row in updates if row[2] == order_id]
        runs = [
            (status, next(run)[1])
            for status, run in groupby(order_updates, key=lambda row: row[3])
        ]
        end_times = [start_time for _, start_time in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(
            zip(runs, end_times, strict=True), start=1
        ):
            expected.append((order_id, version, *run, end_time, end_time is None))
    change_feed = records(
        "update_id changed_at order_id order_status", *updates, *updates[::5]
    )
    chance.shuffle(change_feed)
    assert_same_rows(
        collect_tuples(
            build_status_history(make_df(spark, tables.ORDER_UPDATES, change_feed))
        ),
        expected,
    )


def test_batches_contain_each_row_once_in_order(spark):
    batches = split_into_ordered_batches(spark.range(90), floor(col("id") / 7), 4)
    assert len(batches) == 4
    assert [row.id for batch in batches for row in batch.collect()] == list(range(90))


@pytest.fixture
def mixed_baskets(chance):
    sizes = [45, 45, 40, 30, 12, 12, 9, 7] + [chance.randint(1, 4) for _ in range(120)]
    basket_products = [
        [f"p{n:02}" for n in chance.sample(range(70), size)] for size in sizes
    ]
    # Products with nearly identical basket sets, sharing only wide baskets, only narrow ones, or both.
    similar_products = {
        "a": [0, 1],
        "b": [0, 1],
        "c": [1, 2, 3, 4, 5],
        "d": [0, 1, 2, 3, 4, 5],
    }
    similar_products |= {
        "e": [20, 21, 22],
        "f": [20, 21, 22, 23],
        "g": [2, 3, 30],
        "h": [0, 2, 3, 30],
    }
    for product, basket_indices in similar_products.items():
        for index in basket_indices:
            basket_products[index].append(product)
    return [sorted(basket) for basket in basket_products]


def create_order_products_df(spark, basket_products):
    rows = [
        (f"o{i}", product)
        for i, basket in enumerate(basket_products)
        for product in basket
    ]
    return create_small_df(spark, rows, ORDER_PRODUCTS_SCHEMA)


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_frequent_pairs(spark, monkeypatch, mixed_baskets, at_least):
    monkeypatch.setattr(baskets, "TILE_SIZE", 8)
    product_counts = Counter(product for basket in mixed_baskets for product in basket)
    pair_counts = Counter(
        pair for basket in mixed_baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, product_counts[a], product_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= at_least
    ]
    result_df = baskets.find_frequent_pairs(
        create_order_products_df(spark, mixed_baskets), at_least, wide=3
    )
    assert_same_rows(collect_tuples(result_df), expected)


@pytest.mark.parametrize(("most_held", "min_pct"), [(1, 60), (3, 60), (4, 75)])
def test_strong_links_preserve_connected_components(
    spark, mixed_baskets, most_held, min_pct
):
    product_counts = Counter(product for basket in mixed_baskets for product in basket)
    pair_counts = Counter(
        pair for basket in mixed_baskets for pair in combinations(basket, 2)
    )
    strong_pairs = {
        (a, b)
        for (a, b), support in pair_counts.items()
        if support >= 2
        and support * 100 >= min_pct * max(product_counts[a], product_counts[b])
    }

    def find_components(edges):
        components = {}
        for a, b in edges:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
        return components

    result_df = baskets.find_strong_links(
        create_order_products_df(spark, mixed_baskets), 2, min_pct, most_held, wide=8
    )
    edges = {
        tuple(sorted(edge)) for edge in collect_tuples(result_df) if edge[0] != edge[1]
    }
    assert (
        strong_pairs
        and edges <= strong_pairs
        and find_components(edges) == find_components(strong_pairs)
    )


@pytest.mark.parametrize("most_held", [2, 8])
def test_partner_counts(spark, monkeypatch, mixed_baskets, most_held):
    monkeypatch.setattr(baskets, "TILE_SIZE", 8)
    adjacency = defaultdict(set)
    for basket in mixed_baskets:
        for product in basket:
            adjacency[product].update(basket)
    expected = [
        (product, len(neighbors) - 1)
        for product, neighbors in adjacency.items()
        if len(neighbors) > 1
    ]
    sized_baskets_df = baskets.with_basket_size(
        create_order_products_df(spark, mixed_baskets)
    )
    assert_same_rows(
        collect_tuples(baskets.count_partners(sized_baskets_df, most_held, wide=3)),
        expected,
    )


def test_large_baskets_avoid_pair_explosion(spark):
    # Enumerating the product pairs in these two baskets would produce ten billion rows.
    size = 100_000
    large_baskets_df = spark.range(2 * size).selectExpr(
        "concat('huge', id % 2)", "concat('p', id div 2)"
    )
    order_products_df = create_order_products_df(spark, [["p1", "p2", "other"]]).union(
        large_baskets_df
    )
    assert collect_tuples(baskets.find_frequent_pairs(order_products_df, 3)) == [
        ("p1", "p2", 3, 3, 3)
    ]
    partners_df = baskets.count_partners(baskets.with_basket_size(order_products_df))
    counts = dict(collect_tuples(partners_df.groupBy("partner_count").count()))
    assert counts == {size - 1: size - 2, size: 2, 2: 1}
    assert collect_tuples(
        cluster_product_families(order_products_df).drop("product_id").distinct()
    ) == [("p0", size)]


def test_many_overlapping_large_baskets_avoid_pair_explosion(spark):
    # Each of the twelve orders omits a different twelfth of the products: roughly thirty billion pairs in total.
    size = 72_000
    large_baskets_df = spark.range(12 * size).filter("id % 12 != id div 12 % 12")
    large_baskets_df = large_baskets_df.selectExpr(
        "concat('huge', id % 12)", "concat('p', id div 12)"
    )
    order_products_df = create_order_products_df(spark, [["p1", "p2", "other"]]).union(
        large_baskets_df
    )
    partners_df = baskets.count_partners(baskets.with_basket_size(order_products_df))
    counts = dict(collect_tuples(partners_df.groupBy("partner_count").count()))
    assert counts == {size - 1: size - 2, size: 2, 2: 1}
    assert collect_tuples(
        cluster_product_families(order_products_df).drop("product_id").distinct()
    ) == [("p0", size)]


def test_connected_components_handles_long_chains(spark, chance):
    nodes = chance.sample(range(1000), 700)
    chain = nodes[:500]
    star = nodes[500:650]
    ring = nodes[650:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], leaf) for leaf in star)]
    edges += [*zip(ring, ring[1:] + ring[:1], strict=True), (None, chain[0])]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    result_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    assert_same_rows(collect_tuples(result_df), expected)


def test_product_pagerank_matches_exact_solution(spark, mixed_baskets):
    star = [["hub", f"spoke{i}"] for i in range(30)]
    basket_products = [*mixed_baskets, *star, ["loner"]]
    product_ids = sorted(
        {product for basket in basket_products if len(basket) > 1 for product in basket}
    )
    weights = np.zeros((len(product_ids), len(product_ids)))
    for a, b in (
        pair for basket in basket_products for pair in combinations(basket, 2)
    ):
        weights[product_ids.index(a), product_ids.index(b)] += 1
    weights += weights.T
    system_matrix = np.eye(len(product_ids)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(system_matrix, np.full(len(product_ids), 0.15))

    order_products_df = create_order_products_df(spark, basket_products)
    null_keys_df = create_small_df(
        spark, [(None, "hub"), (None, "p01"), ("o1", None)], ORDER_PRODUCTS_SCHEMA
    )
    actual = sorted(
        collect_tuples(
            compute_product_pagerank(
                order_products_df.union(order_products_df).union(null_keys_df)
            )
        )
    )
    assert [row[:2] for row in actual] == list(
        zip(product_ids, (weights > 0).sum(axis=0), strict=True)
    )
    np.testing.assert_allclose([row[2] for row in actual], expected_scores, rtol=0.001)
