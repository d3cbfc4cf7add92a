"""Test the fact table and dashboard reports against hand-calculated results."""

import pytest

from tallyhouse.operators.cleaning import clean_order_items, clean_reviews
from tallyhouse.operators.rates import get_stored_rate
from tallyhouse.operators.rollups import payment_rollup, review_rollup
from tallyhouse.plans.inputs import load_facts
from tallyhouse.reports import dashboard
from tallyhouse.scratch import materialize
from tallyhouse.sources import tables
from tests.samples import make_order, records
from tests.support import assert_same_rows, make_df, collect_tuples, write_tables

NAN = float("nan")


@pytest.fixture(scope="module")
def facts(spark, small_shop):
    return materialize(load_facts(spark, small_shop))


def create_delivered_facts_df(spark, columns, *rows):
    rows = [{"order_status": "delivered", **row} for row in records(columns, *rows)]
    return make_df(spark, tables.FACTS, rows)


def test_fact_rows(facts):
    columns = (
        "order_id category_en item_revenue_usd price_usd payment_type total_payment review_score "
        "delivery_days estimated_days on_time"
    )
    assert facts.dtypes == list(tables.FACTS.types.items())
    assert_same_rows(
        collect_tuples(facts.select(columns.split())),
        [
            ("o1", "Garden Leisure", 22.0, 20.0, "credit_card", 165.0, 4.5, 4, 9, True),
            ("o1", "Pc Gamer", 11.0, 10.0, "credit_card", 165.0, 4.5, 4, 9, True),
            ("o2", "Garden Leisure", 44.0, 40.0, "boleto", 220.0, 2.0, 10, 9, False),
            ("o3", "Unknown", 6.0, 6.0, "not_defined", 30.0, None, None, 9, False),
            ("o4", "Unknown", None, None, None, None, 1.0, None, 10, False),
        ],
    )


def test_all_reports_return_expected_rows_in_order(facts):
    reports = {
        name: collect_tuples(report_df)
        for name, report_df in dashboard.build_all_reports(facts).items()
    }
    reports["late_vs_review"].sort()
    assert reports == {
        "kpi_summary": [(3, 83.0, 20.75, 3.67, 50.0)],
        "monthly_revenue": [
            ("2018-01", 2018, 1, 77.0, 2),
            ("2018-02", 2018, 2, 6.0, 1),
        ],
        "top_categories": [
            ("Garden Leisure", 66.0, 2, 30.0, 3.25, 85.7),
            ("Pc Gamer", 11.0, 1, 10.0, 4.5, 100.0),
        ],
        "revenue_by_state": [("RJ", 1, 44.0, 2.0), ("SP", 2, 39.0, 4.5)],
        "payment_breakdown": [
            ("Boleto", 1, 44.0, 220.0),
            ("Credit Card", 1, 33.0, 165.0),
        ],
        "delivery_performance": [
            ("2018-01", 2018, 1, 3, 2, 66.7, 6.0),
            ("2018-02", 2018, 2, 1, 0, 0.0, None),
        ],
        "review_distribution": [(1, 1, "1 ★"), (2, 1, "2 ★"), (4, 2, "4 ★")],
        "late_vs_review": [("Late", 1.5, 2), ("On time", 4.5, 2)],
    }


def test_cumulative_share_uses_top_categories_and_breaks_ties_by_name(spark):
    facts_df = create_delivered_facts_df(
        spark,
        "category_en item_revenue_usd",
        ("Bare", None),
        *((name, 1.0) for name in "hgfedcba")
    )

    def collect_shares(report_df):
        return collect_tuples(report_df.select("category", "cumulative_pct"))

    assert collect_shares(dashboard.top_categories(facts_df, 2)) == [
        ("a", 50.0),
        ("b", 100.0),
    ]
    assert collect_shares(dashboard.limit_top_categories(facts_df, 5))[-1] == (
        "e",
        62.5,
    )
    assert collect_shares(dashboard.top_categories(facts_df))[-2:] == [
        ("h", 100.0),
        ("Bare", None),
    ]


def test_rejects_out_of_range_category_limits(facts):
    with pytest.raises(ValueError):
        dashboard.top_categories(facts, -1)
    with pytest.raises(ValueError):
        dashboard.limit_top_categories(facts, 21)


def test_year_overview_applies_optional_year_filter(facts):
    assert dashboard.year_overview(facts, 2017).isEmpty()
    assert collect_tuples(dashboard.year_overview(facts, 2018)) == collect_tuples(
        dashboard.year_overview(facts)
    )


def test_payment_type_spellings_are_grouped_separately(spark):
    facts_df = create_delivered_facts_df(
        spark,
        "order_id payment_type",
        ("o1", "credit_card"),
        ("o2", "credit_card"),
        ("o3", "CREDIT CARD"),
        ("o4", "not_defined"),
        ("o5", None),
    )
    shares_df = dashboard.payment_share(facts_df).select("payment_type", "share_pct")
    assert collect_tuples(shares_df) == [("Credit Card", 66.7), ("Credit Card", 33.3)]


def test_kpi_summary_without_delivered_rows(spark):
    assert collect_tuples(dashboard.kpi_summary(make_df(spark, tables.FACTS, []))) == [
        (0, *[None] * 4)
    ]


def test_null_join_keys_match_and_duplicate_keys_fan_out(spark, tmp_path):
    purchased_at = "2018-01-01 00:00:00"
    rows_by_table = {
        tables.ORDERS: [
            make_order(None, None, "a", purchased_at),
            make_order("bare", "c", "b", purchased_at),
        ],
        tables.ORDER_ITEMS: records(
            "product_id price freight_value", ("twice", 1.0, 0.0)
        ),
        tables.PRODUCTS: records(
            "product_id product_category_name",
            ("twice", "x"),
            ("twice", None),
            (None, "no_id"),
        ),
        tables.CATEGORY_TRANSLATION: records(
            "product_category_name_english", ("no_name",)
        ),
        tables.CUSTOMERS: records("customer_state", ("XX",)),
        tables.PAYMENTS: records("src_pos payment_value", (1, 5.0)),
    }
    facts_df = load_facts(spark, write_tables(tmp_path, rows_by_table))
    assert_same_rows(
        collect_tuples(
            facts_df.select(
                "order_id", "category_en", "customer_state", "total_payment"
            )
        ),
        [
            (None, "X", "XX", None),
            (None, "No Name", "XX", None),
            ("bare", "No Id", None, None),
        ],
    )


def test_items_require_positive_price_and_non_missing_freight(spark):
    amounts = [(5.0, -5.0), (1.0, 0.0), (NAN, 1.0), (1.0, NAN), (0.0, 1.0), (None, 1.0)]
    items_df = make_df(
        spark, tables.ORDER_ITEMS, records("price freight_value", *amounts)
    )
    cleaned_df = clean_order_items(items_df).select("item_revenue", "shipping_pct")
    assert collect_tuples(cleaned_df) == [(0.0, None), (1.0, 0.0)]


def test_first_payment_type_is_selected_by_source_position(spark):
    rows = records(
        "src_pos order_id payment_type payment_value",
        (9, "o", "voucher", NAN),
        (2, "o", None, None),
        (5, "o", "boleto", None),
        (1, None, "debit_card", 1.0),
    )
    payments_df = make_df(spark, tables.PAYMENTS, rows)
    assert collect_tuples(payment_rollup(payments_df)) == [("o", "boleto", None, 0)]


def test_review_means_round_half_even_without_comment_column(spark):
    rows = [
        {"order_id": "o", "review_score": score} for score in (5.0, 4.0, 4.0, 4.0, NAN)
    ]
    reviews_df = make_df(spark, tables.REVIEWS, rows)
    assert collect_tuples(review_rollup(clean_reviews(reviews_df))) == [("o", 4.2)]


@pytest.mark.parametrize(
    ("pair", "rate", "expected"),
    [
        ("BRL_USD", 0.0, 0.0),
        ("BRL_USD", NAN, 0.2),
        ("BRL_USD", None, 0.2),
        ("brl_usd", 0.3, 0.2),
    ],
)
def test_stored_rate_falls_back_only_when_missing(spark, pair, rate, expected):
    rates_df = make_df(
        spark, tables.EXCHANGE_RATES, records("currency_pair rate", (pair, rate))
    )
    assert get_stored_rate(rates_df) == expected
