"""Tests for predictive models: holdout accuracy, data leakage, and recovery of known effects."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.models import categories, complaints, recommendations
from tallyhouse.models.categories import impute_categories
from tallyhouse.models.forecast import forecast_revenue, project_total
from tallyhouse.models.segments import segment_customers
from tallyhouse.models.tastes import taste_groups
from tallyhouse.plans.inputs import load_facts
from tallyhouse.scratch import materialize
from tallyhouse.sources import tables
from tallyhouse.sources.literals import create_small_df
from tests.samples import parse_datetime, make_order, records
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    read_tables,
    run_duckdb_query,
    collect_tuples,
    write_tables,
)

CUTOFF_DATE = "2018-07-01"
ORDER_SUMMARY_SQL = "-- uses: order_summary\nFROM order_summary"
CUSTOMERS_SCHEMA = (
    "customer_id string, recency_days int, order_count bigint, spend_brl double"
)


@pytest.fixture(params=["sf0.01", pytest.param("sf0.1", marks=pytest.mark.thorough)])
def folder(request):
    return data_dir(request.param)


def test_late_delivery_model_meets_auc_and_calibration_thresholds(spark, folder):
    predictions = QUERIES["late_delivery_model"](spark, folder).toPandas()
    summary = run_duckdb_query(folder, ORDER_SUMMARY_SQL)
    assert sorted(predictions.order_id) == sorted(
        summary.order_id[summary.purchased_at >= CUTOFF_DATE]
    )
    assert predictions.late_probability.between(0, 1).all()
    labelled = predictions.dropna()
    late = labelled.is_late.astype(bool)
    roc_auc = (labelled.late_probability.rank()[late].mean() - (late.sum() + 1) / 2) / (
        ~late
    ).sum()
    assert roc_auc >= 0.75
    assert labelled.late_probability.mean() == pytest.approx(late.mean(), abs=0.03)


def test_delivery_days_model_beats_median_baseline_and_meets_coverage_target(
    spark, folder
):
    predictions = QUERIES["delivery_days_model"](spark, folder).toPandas()
    assert predictions.predicted_days.between(0, predictions.promise_days).all()
    train = run_duckdb_query(
        folder,
        f"{ORDER_SUMMARY_SQL} WHERE is_delivered AND purchased_at < '{CUTOFF_DATE}'",
    )
    median_days = (
        (train.delivered_at - train.purchased_at) / pd.Timedelta(days=1)
    ).median()
    labelled = predictions.dropna()
    mae = (labelled.actual_days - labelled.predicted_days).abs().mean()
    assert mae <= 0.8 * (labelled.actual_days - median_days).abs().mean()
    assert 0.86 <= (labelled.actual_days <= labelled.promise_days).mean() <= 0.94


@pytest.mark.parametrize("name", ["late_delivery_model", "delivery_days_model"])
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, messy_shop, tmp_path, name
):
    summary = run_duckdb_query(messy_shop, ORDER_SUMMARY_SQL)
    holdout_ids = set(summary.order_id[summary.purchased_at >= CUTOFF_DATE])
    table_rows = read_tables(messy_shop)
    for row in table_rows[tables.ORDERS]:
        if row["order_id"] in holdout_ids:
            row.update(
                dict.fromkeys(
                    tables.ORDER_TIMESTAMP_COLUMNS[1:4], "2020-01-01 00:00:00"
                )
            )
            row["order_status"] = "delivered"
    table_rows[tables.REVIEWS] = []
    original, changed = (
        collect_tuples(QUERIES[name](spark, input_dir).drop("is_late", "actual_days"))
        for input_dir in (messy_shop, write_tables(tmp_path, table_rows))
    )
    assert len(original) == len(holdout_ids) and all(
        None not in row for row in original
    )
    assert_same_rows(changed, original)


def test_delivery_days_model_learns_effect_of_rarest_shipping_lane(spark, tmp_path):
    orders, items = [], []
    for origin, destination in np.ndindex(18, 18):
        is_slow = origin == destination == 17
        for day in ["2018-01-10"] * (9 if is_slow else 10) + ["2018-08-10"]:
            times = [
                str(parse_datetime(day) + timedelta(days))
                for days in (0, 25 if is_slow else 5, 30)
            ]
            orders.append(
                make_order(f"o{len(orders)}", f"c{destination}", "delivered", *times)
            )
            items.append(
                {"order_id": orders[-1]["order_id"], "seller_id": f"s{origin}"}
            )
    table_rows = {
        tables.ORDERS: orders,
        tables.ORDER_ITEMS: items,
        tables.CUSTOMERS: records(
            "customer_id customer_state", *((f"c{n}", f"{n}") for n in range(18))
        ),
        tables.SELLERS: records(
            "seller_id seller_state", *((f"s{n}", f"{n}") for n in range(18))
        ),
    }
    predictions = QUERIES["delivery_days_model"](
        spark, write_tables(tmp_path, table_rows)
    )
    days_by_order = dict(
        collect_tuples(predictions.select("order_id", "predicted_days"))
    )
    assert days_by_order.pop(orders[-1]["order_id"]) > 1.5 * max(days_by_order.values())


def test_delivery_days_model_distinguishes_shipping_lanes_with_few_samples(
    spark, tmp_path
):
    orders = []
    for customer, duration in (("near", 3), ("far", 25)):
        for day in ["2018-01-10"] * 4 + ["2018-08-10"]:
            times = [
                str(parse_datetime(day) + timedelta(days)) for days in (0, duration, 30)
            ]
            orders.append(make_order(f"o{len(orders)}", customer, "delivered", *times))
    customers = records("customer_id customer_state", ("near", "SP"), ("far", "AM"))
    input_dir = write_tables(
        tmp_path, {tables.ORDERS: orders, tables.CUSTOMERS: customers}
    )
    predictions = QUERIES["delivery_days_model"](spark, input_dir)
    days_by_order = dict(
        collect_tuples(predictions.select("order_id", "predicted_days"))
    )
    assert days_by_order["o4"] < days_by_order["o9"]


def test_projection_extrapolates_linear_trend_with_multiplicative_seasonality():
    def true_total(month):
        return (1000 + 30 * month) * (1.6 if month % 12 == 10 else 1.0)

    projected = project_total({month: true_total(month) for month in range(30)}, 30, 5)
    assert projected == pytest.approx(
        [true_total(month) for month in range(30, 35)], rel=1e-3
    )
    assert project_total({28: 10, 29: 30}, 30, 2) == pytest.approx([20, 20], abs=1e-3)


def test_trend_weight_increases_smoothly_with_history_length():
    def compute_trend_weight(months):
        (projected,) = project_total(
            {month: 100 + month for month in range(months)}, months, 1
        )
        mean = 100 + (months - 1) / 2
        return (projected - mean) / (100 + months - mean)

    increments = np.diff([compute_trend_weight(months) for months in range(2, 30)])
    assert (increments > 0).all() and increments.max() < 0.2


def test_forecast_beats_category_mean_baseline_without_leakage(spark):
    facts = materialize(load_facts(spark, data_dir("sf0.1")))
    train = facts.where("order_yearmonth < '2018-07'")
    forecast, train_only_forecast = (
        forecast_revenue(df, date.fromisoformat(CUTOFF_DATE), 5)
        .orderBy("category", "order_yearmonth")
        .toPandas()
        for df in (facts, train)
    )
    assert list(forecast.forecast_usd) == list(train_only_forecast.forecast_usd)
    by_category = train.where("order_status = 'delivered'").groupBy("category_en")
    baseline = (
        forecast.category.map(dict(collect_tuples(by_category.sum("item_revenue_usd"))))
        / 30
    )
    total_abs_error = (forecast.forecast_usd - forecast.actual_usd).abs().sum()
    assert total_abs_error <= 0.6 * (baseline - forecast.actual_usd).abs().sum()
    assert forecast.forecast_usd.sum() == pytest.approx(
        forecast.actual_usd.sum(), rel=0.1
    )


@pytest.mark.parametrize(
    ("name", "gain"),
    [("product_recommendations", 1.4), ("category_recommendations", 2.5)],
)
def test_recommendations_beat_popularity_baseline_on_holdout(spark, name, gain):
    purchases = run_duckdb_query(
        data_dir("sf0.1"),
        f"""-- uses: order_summary
        SELECT DISTINCT customer_id, product_id, purchased_at < '{CUTOFF_DATE}' AS early
        FROM order_summary JOIN order_items USING (order_id) WHERE is_delivered""",
    ).dropna()
    train = purchases[purchases.early]
    holdout = purchases[~purchases.early]
    purchased, relevant = (
        df.groupby("customer_id").product_id.agg(set) for df in (train, holdout)
    )
    popularity = train.groupby("product_id").size()
    ranking = list(popularity.sort_values(ascending=False, kind="stable").index)

    result = QUERIES[name](spark, data_dir("sf0.1")).toPandas()
    recommended = result.groupby("customer_id").product_id.agg(set)
    assert list(recommended.index) == list(purchased.index) and set(
        recommended.map(len)
    ) == {10}
    hits = baseline_hits = 0
    for customer in relevant.index.intersection(purchased.index):
        assert not recommended[customer] & (purchased[customer] | set(ranking[:10]))
        baseline = [
            product for product in ranking[10:999] if product not in purchased[customer]
        ][:10]
        hits += bool(recommended[customer] & relevant[customer])
        baseline_hits += bool(set(baseline) & relevant[customer])
    assert hits >= gain * baseline_hits


@pytest.mark.thorough
def test_recommendations_beat_popularity_baseline_on_10x_catalog(
    spark, record_property
):
    # Synthetic purchases, as sparse as the sample data: 38% use the customer's favourite category.
    rng = np.random.default_rng(0)
    cutoff = date.fromisoformat(CUTOFF_DATE)
    category_weights = np.arange(1, 73) ** -0.8
    category = np.sort(
        rng.choice(72, 60_000, p=category_weights / category_weights.sum())
    )
    cum_demand = np.append(0, (rng.pareto(1.9, 60_000) + 0.3).cumsum())
    edges = cum_demand[np.searchsorted(category, range(73))]
    customer = np.repeat(
        range(180_000), np.ceil(rng.lognormal(0.6, 1, 180_000)).astype(int)
    )
    favourite = rng.choice(72, 180_000, p=np.diff(edges) / cum_demand[-1])[customer]
    in_favourite = rng.random(len(customer)) < 0.38
    draws = rng.uniform(
        edges[favourite] * in_favourite,
        np.where(in_favourite, edges[favourite + 1], cum_demand[-1]),
    )
    purchases = pd.DataFrame(
        {"customer_id": customer, "product_id": np.searchsorted(cum_demand, draws)}
    )
    purchases = purchases.drop_duplicates()
    purchases["purchased_at"] = np.datetime64(CUTOFF_DATE) + rng.integers(
        -600, 200, len(purchases)
    )

    purchases_df = materialize(spark.createDataFrame(purchases))
    train, holdout = (
        purchases_df.where(f"purchased_at {op} '{CUTOFF_DATE}'") for op in ("<", ">=")
    )
    single_group = train.selectExpr("product_id", "0 AS group").distinct()
    hits, baseline_hits = (
        recommended.join(holdout, ["customer_id", "product_id"])
        .select("customer_id")
        .distinct()
        .count()
        for recommended in (
            recommendations.recommend_with_tuned_prior(train, cutoff, taste_groups),
            recommendations.recommend(train, single_group),
        )
    )
    assert hits >= 1.2 * baseline_hits > 0
    record_property("gain", hits / baseline_hits)


def test_recommendations_match_brute_force_ranking(spark, many_slices):
    rng = random.Random(4)
    catalog = [f"p{i:03}" for i in range(150)]
    product_groups = {product: i % 4 for i, product in enumerate(catalog[:120])}
    sizes = {f"c{i}": rng.randint(1, 9) for i in range(40)} | {"big": 130, "all": 147}
    purchased = {
        customer: set(rng.sample(catalog, size)) for customer, size in sizes.items()
    }
    pairs = [
        (customer, product)
        for customer, products in purchased.items()
        for product in products
    ]
    popularity = pd.Series([product for _, product in pairs]).value_counts()
    candidates = sorted(
        popularity.index, key=lambda product: (-popularity[product], product)
    )[10:]

    def score_candidate(customer, product):
        group_products = [
            p
            for p in candidates
            if product_groups.get(p, -1) == product_groups.get(product)
        ]
        share_in_group = popularity[product] / max(popularity[group_products].sum(), 1)
        affinity = len(purchased[customer] & set(group_products))
        return max(
            affinity * share_in_group,
            30 * (popularity[product] / popularity[candidates].sum()),
        )

    expected = []
    for customer, products in purchased.items():
        ranked = sorted(
            set(candidates) - products, key=lambda p: (-score_candidate(customer, p), p)
        )
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(ranked[:10], start=1)
        ]
    result = recommendations.recommend(
        create_small_df(spark, pairs, "customer_id string, product_id string"),
        create_small_df(
            spark, list(product_groups.items()), "product_id string, group int"
        ),
    )
    assert_same_rows(collect_tuples(result), expected)


def test_category_imputation_beats_majority_class_baseline(spark, folder):
    products = QUERIES["category_imputation"](spark, folder).toPandas()
    assert products.product_id.is_unique and products.confidence.between(0, 1).all()
    labelled = products.dropna(subset="known_category")
    assert set(products.predicted_category) <= set(labelled.known_category)
    accuracy = (labelled.known_category == labelled.predicted_category).mean()
    assert accuracy >= 3 * labelled.known_category.value_counts(normalize=True).max()


def test_category_imputation_has_no_target_leakage(spark):
    empty_dfs = make_df(spark, tables.CATEGORY_TRANSLATION, []), make_df(
        spark, tables.ORDER_ITEMS, []
    )

    def predict(*rows):
        products = records("product_id product_category_name product_weight_g", *rows)
        result = impute_categories(
            make_df(spark, tables.PRODUCTS, products), *empty_dfs
        )
        return {row[0]: row[2:] for row in collect_tuples(result)}

    train_rows = [("a", "light", 10.0), ("b", "light", 12.0), ("c", "heavy", 900.0)]
    train_rows.append(("d", "heavy", None))
    predictions = {
        predict(*train_rows, ("x", label, 11.0))["x"]
        for label in ("light", "heavy", "own", None)
    }
    assert len(predictions) == 1 and predictions.pop()[0] == "Light"
    assert predict(("x", "own", 1.0), ("y", None, None)) == {
        "x": (None, None),
        "y": ("Own", 1.0),
    }


def test_category_imputation_is_independent_of_block_size(spark, monkeypatch):
    expected = collect_tuples(
        QUERIES["category_imputation"](spark, data_dir("sf0.001"))
    )
    monkeypatch.setattr(categories, "CATEGORIES_PER_BLOCK", 7)
    assert_same_rows(
        collect_tuples(QUERIES["category_imputation"](spark, data_dir("sf0.001"))),
        expected,
    )


def test_segments_are_compact_and_ordered_by_mean_spend(spark, folder):
    customers = QUERIES["customer_segments"](spark, folder).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "spend_brl"]].clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert customers.groupby("segment").spend_brl.mean().is_monotonic_increasing
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(scaled)), customers.segment - 1]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.4 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize("spends", [[3.0], [1.0, 2.0], [1.0, 1.01, 1.02, 1.03, 9000.0]])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, spends):
    rows = [(f"c{spend}-{i}", 7, 1, spend) for spend in spends for i in range(3)]
    result = segment_customers(create_small_df(spark, rows, CUSTOMERS_SCHEMA)).select(
        "segment", "spend_brl"
    )
    assert sorted(set(collect_tuples(result))) == list(enumerate(spends, start=1))


def test_recovers_synthetic_complaint_themes(spark):
    # Synthetic comments, each sampled from one theme. Some start with a long run of stop words.
    rng = random.Random(5)
    themes = [
        "courier parcel slow",
        "cracked dented torn",
        "size colour model",
        "rude refund call",
    ]
    rows = []
    for i in range(200):
        padding = "it was the " * rng.choice([0, 2000])
        words = rng.sample(themes[i % 4].split(), 2)
        rows.append((f"r{i}", padding + ", ".join(words).upper()))
    rows += [*rows[:9], ("odd", "zzz 🐌"), ("marker", "n/a"), ("silent", None)]
    comments = records("review_id review_comment_message", *rows)
    reviews = [{"review_score": 1.0, **row} for row in comments]
    reviews.append(
        {"review_id": "glad", "review_score": 5.0, "review_comment_message": "parcel"}
    )

    classified = complaints.classify_complaints(
        make_df(spark, tables.REVIEWS, reviews)
    ).collect()
    by_review_id = {row.review_id: row for row in classified}
    assert (
        len(classified) == 201 and by_review_id["odd"].theme == complaints.OTHER_THEME
    )
    for i in range(200):
        assert set(by_review_id[f"r{i}"].theme_words.split(", ")) == set(
            themes[i % 4].split()
        )


def test_detects_rare_theme_in_large_vocabulary(spark):
    # Synthetic comments, nearly all made of randomly generated words.
    rng = random.Random(9)
    common_words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(2400)]
    texts = [" ".join(rng.sample(common_words, 20)) for _ in range(6000)] + [
        "battery fire smoke"
    ] * 30
    rows = [(f"r{i}", text, 1.0) for i, text in enumerate(texts)]
    reviews = make_df(
        spark,
        tables.REVIEWS,
        records("review_id review_comment_message review_score", *rows),
    )
    result = complaints.classify_complaints(reviews).where(
        "theme_words = 'battery fire smoke'"
    )
    assert {row.review_id for row in result.collect()} == {
        row[0] for row in rows[6000:]
    }


@pytest.mark.parametrize("length", [9, 300])
def test_topic_cooccurrences_are_counted_regardless_of_distance(spark, length):
    comments = [
        range(length),
        range(length),
        range(length - 1, -1, -1),
        (0, length, length - 1),
    ]
    rows = [
        (n, pos, f"t{t:03}")
        for n, topics in enumerate(comments)
        for pos, t in enumerate(topics)
    ]
    comments_by_topic = {
        topic: {n for n, _, row_topic in rows if row_topic == topic}
        for _, _, topic in rows
    }
    expected = [
        (
            topic_a,
            topic_b,
            count,
            len(comments_by_topic[topic_a]),
            len(comments_by_topic[topic_b]),
        )
        for topic_a, topic_b in combinations(sorted(comments_by_topic), 2)
        if (count := len(comments_by_topic[topic_a] & comments_by_topic[topic_b])) >= 3
    ]
    cooccurrences = complaints._count_topic_cooccurrences(
        create_small_df(spark, rows, "comment long, place int, topic string")
    )
    assert_same_rows(
        collect_tuples(
            cooccurrences.select("one", "other", "both", "one_in", "other_in")
        ),
        expected,
    )


def test_sample_complaints_map_to_expected_topics_and_themes(spark):
    reviews = spark.read.parquet(f"{data_dir('sf0.1')}/reviews.parquet")
    classified = complaints.classify_complaints(reviews).toPandas()
    topic_groups = [
        ["nobody picks phone", "freight cost goods", "seller answered"],
        ["tracking stood weeks", "late birthday", "courier rang"],
        ["seams apart", "scratches lid", "broke"],
        ["piece missing", "model photo", "paid two received"],
    ]
    theme_by_topic = dict(zip(classified.topic, classified.theme, strict=True))
    themes = [{theme_by_topic[topic] for topic in topics} for topics in topic_groups]
    assert len(set().union(*themes)) == sum(map(len, themes))
    assert (classified.theme == complaints.OTHER_THEME).mean() < 0.02
    assert sorted(map(sorted, themes)) == [[1], [2], [3], [4]]


def test_every_complaint_is_counted_once_across_categories(spark, messy_shop):
    weights = QUERIES["complaint_themes"](spark, messy_shop).toPandas()
    complaint_reviews = run_duckdb_query(
        messy_shop,
        """SELECT DISTINCT review_id, order_id, review_comment_message FROM reviews
        WHERE review_score BETWEEN 1 AND 2 AND review_comment_message NOT IN ('', 'n/a', 'None')""",
    )
    assert weights.complaints.sum() == pytest.approx(len(complaint_reviews))
    by_category_month = weights.groupby(["category", "order_yearmonth"], dropna=False)
    np.testing.assert_allclose(by_category_month.theme_share.sum(), 1)


def test_recovers_known_revenue_loss_despite_seasonal_confounding(spark, tmp_path):
    # November customers get more late deliveries but also spend more. The true loss per late delivery is 40.
    rng = random.Random(6)
    orders, items, customers = [], [], []

    def add_order(customer, day, delay, price):
        times = [str(day + timedelta(days)) for days in (0, 10 + delay, 10)]
        orders.append(make_order(f"o{len(orders)}", customer, "delivered", *times))
        items.append(
            {"order_id": orders[-1]["order_id"], "price": price, "freight_value": 0.0}
        )

    for i in range(3000):
        customer, in_peak = f"c{i}", rng.random() < 0.5
        late = rng.random() < (0.5 if in_peak else 0.1)
        day = datetime(2016, 11 if in_peak else 5, rng.randint(1, 28))
        customers.append({"customer_id": customer, "customer_state": rng.choice("AB")})
        add_order(customer, day, 3 if late else -3, 50.0)
        add_order(
            customer,
            day + timedelta(60),
            0,
            rng.gauss(200 + 150 * in_peak - 40 * late, 20),
        )
    add_order("latest", datetime(2018, 1, 1), 3, 50.0)
    table_rows = {
        tables.ORDERS: orders,
        tables.ORDER_ITEMS: items,
        tables.CUSTOMERS: customers,
    }

    input_dir = write_tables(tmp_path, table_rows)
    by_state = {
        row.state: row
        for row in QUERIES["late_delivery_revenue_loss"](spark, input_dir).collect()
    }
    assert set(by_state) == {"A", "B", None}
    date_columns = ("order_delivered_customer_date", "order_estimated_delivery_date")
    late_count = sum(row[date_columns[0]] > row[date_columns[1]] for row in orders)
    assert sum(row.late_deliveries for row in by_state.values()) == late_count
    censored_row = by_state.pop(None)
    assert censored_row.pooled_share == 1 and censored_row.lost_revenue_brl > 0
    for row in by_state.values():
        assert row.raw_gap_brl < 0
        assert row.loss_per_delivery_brl == pytest.approx(40, abs=3)
        assert (
            row.lost_revenue_low_brl
            < 40 * row.late_deliveries
            < row.lost_revenue_high_brl
        )
