"""Compare approximate and statistical results with exact calculations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.catalog import QUERIES
from tallyhouse.models.satisfaction import late_review_gap, fit_score_regression
from tallyhouse.plans.inputs import load_order_summary
from tallyhouse.reports.sketches import estimate_best_sellers
from tallyhouse.sources import tables
from tallyhouse.sources.literals import create_small_df
from tests.support import data_dir, run_duckdb_query


@pytest.fixture(params=["messy", pytest.param("sf0.1", marks=pytest.mark.thorough)])
def folder(request, messy_shop):
    return messy_shop if request.param == "messy" else data_dir(request.param)


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.06 * exact)


def test_column_profile(spark, folder):
    profile = {
        row[:2]: row for row in QUERIES["column_profile"](spark, folder).collect()
    }
    for table in tables.RAW_TABLES:
        for name, column in run_duckdb_query(folder, f"FROM {table.name}").items():
            actual = profile.pop((table.name, name))
            values = column.dropna()
            if table.types[name] == "string":
                expected_bounds = (None, None, values.str.len().max())
            else:
                expected_bounds = (values.min(), values.max(), None)
            assert actual[2:7] == (len(column), column.isna().sum(), *expected_bounds)
            assert is_count_within_tolerance(actual.n_distinct, values.nunique())
    assert not profile


def test_approx_distinct_orders_and_customers(spark, folder):
    expected_pdf = run_duckdb_query(
        folder,
        """-- uses: delivered_filter
        SELECT category_en, period, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([order_yearmonth, order_year::TEXT, 'all']) AS period
              FROM delivered_filter)
        GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(QUERIES["approx_distinct_orders"](spark, folder).collect())
    for row, expected in zip(actual, expected_pdf.itertuples(index=False), strict=True):
        assert row[:3] == expected[:3]
        assert is_count_within_tolerance(
            row[3], expected[3]
        ) and is_count_within_tolerance(row[4], expected[4])


def test_approx_price_quantiles(spark, folder):
    facts_pdf = run_duckdb_query(
        folder, "-- uses: delivered_filter\nFROM delivered_filter"
    )
    prices_by_category = dict(
        iter(facts_pdf.dropna(subset="price_usd").groupby("category_en").price_usd)
    )
    for row in QUERIES["approx_price_quantiles"](spark, folder).collect():
        prices = prices_by_category.pop(row.category).to_numpy()
        assert (row.item_count, row.min_usd, row.max_usd) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for percentile in (25, 50, 75, 99):
            value = row[f"p{percentile}_usd"]
            assert value in prices
            assert (prices < value).sum() <= (percentile / 100 + 0.005) * len(
                prices
            ) + 1
            assert (prices <= value).sum() >= (percentile / 100 - 0.005) * len(
                prices
            ) - 1
    assert not prices_by_category


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    total_units = 400_000
    product_expr = (
        when(col("id") % 3 == 0, "dominant")
        .when(col("id") % 480 == 1, "just enough")
        .when(col("id") % 1200 == 2, "too rare")
        .otherwise(col("id").cast("string"))
    )
    valid_df = spark.range(total_units).select(product_expr, lit(1.0), lit(0.0))
    invalid_rows = [
        (None, 1.0, 0.0),
        ("dominant", float("nan"), 0.0),
        ("dominant", 1.0, None),
    ]
    invalid_df = create_small_df(
        spark, invalid_rows, "product_id string, price double, freight_value double"
    )
    actual = {
        row.product_id: row
        for row in estimate_best_sellers(invalid_df.union(valid_df)).collect()
    }
    assert set(actual) == {"dominant", "just enough"}
    for product_id, modulus in (("dominant", 3), ("just enough", 480)):
        assert actual[product_id].approx_units == pytest.approx(
            total_units / modulus, abs=total_units / 1000
        )
        assert actual[product_id].total_units == total_units


def test_review_gaps_and_confidence_intervals(spark, folder):
    expected_pdf = run_duckdb_query(
        folder,
        """-- uses: order_summary
        SELECT customer_state, max(n) FILTER (NOT is_late), max(n) FILTER (is_late),
            sum(if(is_late, -mean, mean)) AS gap, sqrt(sum(spread / n)) AS error
        FROM (SELECT customer_state, is_late, count(review_score) AS n, avg(review_score) AS mean,
                  var_samp(review_score) AS spread
              FROM order_summary GROUP BY ALL)
        WHERE n >= 2 AND is_late IS NOT NULL AND customer_state IS NOT NULL
        GROUP BY ALL HAVING count(*) = 2 ORDER BY ALL""",
    )
    actual = sorted(QUERIES["late_review_gap_interval"](spark, folder).collect())
    assert actual
    for row, expected in zip(actual, expected_pdf.itertuples(index=False), strict=True):
        assert row[:3] == expected[:3] and row.gap == pytest.approx(expected.gap)
        assert row.gap_high - row.gap == pytest.approx(row.gap - row.gap_low)
        max_critical_value = 2 if min(row[1:3]) >= 100 else 12.71
        assert (
            1.959 * expected.error
            <= row.gap_high - row.gap
            <= max_critical_value * expected.error + 1e-6
        )


def test_small_groups_use_student_t_interval(spark):
    rows = [
        ("XX", is_late, score)
        for is_late in (False, True)
        for score in (1.0, 2.0, 3.0, 4.0, 5.0)
    ]
    schema = "customer_state string, is_late boolean, review_score double"
    summary_df = create_small_df(spark, rows, schema)
    # The standard error is 1, with eight degrees of freedom.
    assert late_review_gap(summary_df).first().gap_high == pytest.approx(
        2.306, abs=0.01
    )


def test_score_regression_matches_least_squares(spark, folder):
    design_pdf = run_duckdb_query(
        folder,
        """-- uses: order_summary
        SELECT 1 AS intercept, is_late, epoch(delivered_at - purchased_at) / 86400 AS delivery_days,
            freight_brl / value_brl AS freight_share, item_count, review_score
        FROM order_summary
        WHERE is_late IS NOT NULL AND review_score > 0 AND value_brl > 0 AND delivery_days >= 0""",
    ).astype(float)
    scores = design_pdf.pop("review_score")
    coefficients, (rss,), *_ = np.linalg.lstsq(design_pdf, scores)
    std_errors = np.sqrt(
        rss / (len(design_pdf) - 5) * np.diag(np.linalg.inv(design_pdf.T @ design_pdf))
    )
    result_pdf = pd.DataFrame(QUERIES["review_drivers"](spark, folder).collect())
    assert list(result_pdf[0]) == list(design_pdf) and set(result_pdf[3]) == {
        len(design_pdf)
    }
    np.testing.assert_allclose(
        result_pdf[[1, 2]].T, [coefficients, std_errors], rtol=1e-8
    )


def test_score_regression_returns_null_coefficients_for_collinear_features(
    spark, messy_shop
):
    on_time_df = load_order_summary(spark, messy_shop).withColumn("is_late", lit(False))
    assert {row.coefficient for row in fit_score_regression(on_time_df).collect()} == {
        None
    }


def test_seller_effects_converge_to_ridge_solution(spark, folder):
    sales_pdf = run_duckdb_query(
        folder,
        """-- uses: review_rollup
        SELECT DISTINCT order_id, seller_id, product_id, review_score
        FROM order_items JOIN review_rollup USING (order_id)""",
    ).dropna()
    seller_indices, seller_ids = pd.factorize(sales_pdf.seller_id, sort=True)
    product_indices = pd.factorize(sales_pdf.product_id)[0] + len(seller_ids)
    system_matrix = 5.0 * np.eye(product_indices.max() + 1)
    rhs = np.zeros(product_indices.max() + 1)
    for row_indices in (seller_indices, product_indices):
        np.add.at(
            rhs, row_indices, sales_pdf.review_score - sales_pdf.review_score.mean()
        )
        for column_indices in (seller_indices, product_indices):
            np.add.at(system_matrix, (row_indices, column_indices), 1)
    expected_scores = (
        sales_pdf.review_score.mean()
        + np.linalg.solve(system_matrix, rhs)[: len(seller_ids)]
    )

    result_pdf = (
        QUERIES["seller_review_effects"](spark, folder)
        .toPandas()
        .sort_values("seller_id")
    )
    raw_stats_pdf = sales_pdf.groupby("seller_id").review_score.agg(["size", "mean"])
    assert list(result_pdf.seller_id) == list(seller_ids)
    np.testing.assert_allclose(result_pdf[["observations", "raw_score"]], raw_stats_pdf)
    np.testing.assert_allclose(
        result_pdf.adjusted_score, expected_scores, atol=0.002, rtol=0
    )
