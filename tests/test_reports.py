"""Edge-case tests, one per report, with hand-computed expected results."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.sources import tables
from tests.samples import parse_datetime, make_rate_page, records, update
from tests.samples import make_order as order_row
from tests.support import assert_same_rows, collect_tuples, write_tables


class ShopDataBuilder:
    """Builds the input tables for a test, with a BRL to USD exchange rate of 1."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.rows = defaultdict(list)
        self.add(tables.EXCHANGE_RATES, "currency_pair rate", ("BRL_USD", 1.0))
        self.add(
            tables.CUSTOMERS, "customer_id customer_state", ("sp", "SP"), ("rj", "RJ")
        )
        categories = {
            "ball": "toys",
            "car": "toys",
            "doll": "toys",
            "kite": "toys",
            "pan": "home",
        }
        self.add(
            tables.PRODUCTS, "product_id product_category_name", *categories.items()
        )

    def add(self, table, columns, *rows):
        self.rows[table] += records(columns, *rows)

    def sell(
        self,
        purchased_at,
        *prices,
        to="sp",
        product="ball",
        status="delivered",
        score=None,
        **fields,
    ):
        """Add an order with one item per price. `fields` sets later timestamps and item columns."""
        order_id = f"o{len(self.rows[tables.ORDERS]) + 1}"
        raw_timestamps = [
            purchased_at,
            *(
                fields.pop(name, None)
                for name in ("approved", "shipped", "came", "due")
            ),
        ]
        timestamps = [ts and str(parse_datetime(ts)) for ts in raw_timestamps]
        self.add(
            tables.ORDERS,
            " ".join(tables.ORDERS.columns),
            (order_id, to, status, *timestamps),
        )
        for item_id, price in enumerate(prices, start=1):
            item = {
                "order_id": order_id,
                "order_item_id": item_id,
                "product_id": product,
            }
            self.rows[tables.ORDER_ITEMS].append(
                {**item, "price": price, "freight_value": 0, **fields}
            )
        self.add(tables.REVIEWS, "order_id review_score", (order_id, score))
        return order_id

    def pay(self, order_id, amount, method="card", instalments=1):
        payment = (
            len(self.rows[tables.PAYMENTS]),
            order_id,
            method,
            instalments,
            amount,
        )
        self.add(tables.PAYMENTS, " ".join(tables.PAYMENTS.columns), payment)

    def repeat_last(self, table, **overrides):
        self.rows[table].append({**self.rows[table][-1], **overrides})

    def expect(self, query_name, *expected_rows, where="true"):
        result = QUERIES[query_name](self.spark, write_tables(self.folder, self.rows))
        assert_same_rows(collect_tuples(result.filter(where)), expected_rows)


@pytest.fixture
def shop(spark, tmp_path):
    return ShopDataBuilder(spark, tmp_path)


def test_order_summary_takes_column_minimums_and_deduplicates_items(shop):
    shop.pay(
        shop.sell(
            "2018-01-02", 10, 10, came="2018-01-09", due="2018-01-09", freight_value=1
        ),
        22,
    )
    shop.repeat_last(tables.ORDER_ITEMS)
    earlier_ts = "2018-01-01 00:00:00"
    shop.repeat_last(
        tables.ORDERS,
        order_status=None,
        customer_id="rj",
        order_purchase_timestamp=earlier_ts,
    )
    timestamps = (
        parse_datetime(earlier_ts),
        None,
        None,
        parse_datetime("2018-01-09"),
        parse_datetime("2018-01-09"),
    )
    shop.expect(
        "order_summary",
        (
            "o1",
            "rj",
            "RJ",
            True,
            *timestamps,
            False,
            2,
            22.0,
            2.0,
            "card",
            1,
            22.0,
            None,
        ),
    )


def test_order_level_kpis_exclude_empty_orders_from_value_metrics_only(shop):
    shop.sell("2018-01-01", 10, score=5, came="2018-01-03", due="2018-01-02")
    shop.sell("2018-01-02", 10, 10, 20, came="2018-01-03", due="2018-01-03")
    shop.sell("2018-01-31 23:59:59", to=None, score=2)
    shop.sell("2018-02-01", 99, status="cancelled")
    shop.expect("order_level_kpis", ("2018-01", 3, 1, 25.0, 25.0, 2.0, 3.5, 0.5))


def test_revenue_growth_fills_missing_months_and_resets_ytd_each_year(shop):
    for day, price in (("2017-01-05", 10), ("2017-12-31", 20), ("2018-01-01", 50)):
        shop.sell(day, price)
    shop.expect(
        "revenue_growth",
        ("SP", "2017-01", 10.0, 10.0, None, None),
        ("SP", "2017-02", 0.0, 10.0, 0.0, None),
        *(("SP", f"2017-{month:02}", 0.0, 10.0, None, None) for month in range(3, 12)),
        ("SP", "2017-12", 20.0, 30.0, None, None),
        ("SP", "2018-01", 50.0, 50.0, 2.5, 5.0),
    )


def test_rolling_revenue_windows_span_7_and_28_days(shop):
    shop.sell("2018-01-01 23:59:59", 10)
    shop.sell("2021-01-01", 1)
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(1096)]
    expected = [
        ("Toys", day, *(10.0 * (n < window) for window in (1, 7, 28)))
        for n, day in enumerate(days)
    ]
    shop.expect(
        "daily_revenue_rolling", *expected, ("Toys", date(2021, 1, 1), 1.0, 1.0, 1.0)
    )


def test_peak_days_require_four_weeks_of_history_and_report_top_excess_category(shop):
    shop.sell("2018-01-01", 100)
    shop.sell("2018-01-28", 999)
    shop.sell("2018-01-29", 40)
    shop.sell("2018-01-29", 20, product="pan")
    shop.sell("2018-01-30", 35, product="unlisted")
    first_peak = (date(2018, 1, 29), 1, 60.0, 25.0)
    tied_peak = (date(2018, 1, 30), 2, 35.0, 0.0)
    shop.expect(
        "revenue_peak_days", (*first_peak, "Home", 20.0), (*tied_peak, "Unknown", 35.0)
    )


def test_peak_season_starts_on_november_first(shop):
    shop.sell("2018-10-31 23:59:59", 50)
    shop.sell("2018-11-01", 30)
    shop.sell("2018-12-31", 30, product="pan")
    shop.sell("2018-12-31", 99, product="unlisted")
    rows = [("Home", 2018, 30.0, 0.0, None, 1), ("Toys", 2018, 30.0, 50.0, 3.0, 2)]
    shop.expect("category_seasonality", *rows)


def test_revenue_cube_distinguishes_null_state_from_grand_total(shop):
    shop.sell("2018-01-01", 10, 10, score=5, came="2018-01-02", due="2018-01-02")
    shop.sell("2018-01-01", 5, to="unlisted", score=2)
    shop.expect(
        "revenue_cube",
        (5, None, "SP", None, 20.0, 1, 5.0, 1.0),
        (5, None, None, None, 5.0, 1, 2.0, 0.0),
        (7, None, None, None, 25.0, 2, 4.0, 2 / 3),
        where="rollup_level IN (5, 7)",
    )


def test_revenue_uses_latest_valid_rate_as_of_purchase_time(shop):
    fetches = [
        (1, "2018-01-10", "0.3"),
        (2, "2018-01-10", "0.5"),
        (3, "2018-01-15", "0"),
    ]
    shop.rows[tables.RATE_PAGES] = [make_rate_page(*fetch) for fetch in fetches]
    for day in ("2018-01-09 23:59:59", "2018-01-10", "2018-01-20"):
        shop.sell(day, 100)
    shop.expect("revenue_at_purchase_rate", ("2018-01", 120.0, 300.0, -180.0, 1))


def test_restatement_adjusts_both_months_when_order_changes_month(shop):
    updated_order = order_row(
        shop.sell("2018-01-31", 10), "sp", "delivered", "2018-02-01 00:00:00"
    )
    shop.sell("2018-03-01", 5)
    shop.rows[tables.ORDER_UPDATES] = [
        update(1, "2018-04-01", "2018-04-01", updated_order)
    ]
    shop.expect(
        "revenue_restatement",
        ("2018-01", 10.0, 0.0, -10.0, 1, 0),
        ("2018-02", 0.0, 10.0, 10.0, 0, 1),
        ("2018-03", 5.0, 5.0, 0.0, 1, 1),
    )


def test_revenue_change_is_decomposed_into_drivers(shop):
    shop.sell("2017-01-01", 10, 10, freight_value=1)
    shop.sell("2018-01-01", 12, 12, 12, freight_value=2)
    shop.sell("2017-01-01", 7, product="car")
    shop.sell("2018-01-01", 5, product="doll")
    shop.expect(
        "revenue_change_drivers", ("Toys", 2018, 10.0, 6.0, 5.0, -7.0, 4.0, 18.0)
    )


def test_missing_instalments_count_as_one(shop):
    for price, instalments in ((10, None), (20, 0), (60, 1), (50, 3)):
        shop.pay(shop.sell("2018-01-01", price), price, instalments=instalments)
    shop.pay(shop.sell("2018-01-01", 9), 9, "not_defined")
    rows = [("card", 1, 3, 0.75, 30.0, 20.0), ("card", 3, 1, 0.25, 50.0, 50.0)]
    shop.expect("installment_profile", *rows)


def test_pareto_core_ends_at_exactly_80_percent_of_revenue(shop):
    for product, price in (("kite", 70), ("doll", 10), ("car", 10), ("ball", 10)):
        shop.sell("2018-01-01", price, product=product)
    core_rows = [("kite", 70.0, 1, 0.7, True), ("ball", 10.0, 2, 0.8, True)]
    shop.expect(
        "product_pareto",
        *core_rows,
        ("car", 10.0, 3, 0.9, False),
        ("doll", 10.0, 4, 1.0, False),
    )


def test_product_in_two_categories_is_ranked_in_both(shop):
    shop.add(tables.PRODUCTS, "product_id product_category_name", ("kite", "home"))
    shop.sell("2018-01-01", 5, 5, score=4)
    for product in ("car", "doll", "kite"):
        shop.sell("2018-01-01", 10, product=product)
    shop.expect(
        "top_products_per_category",
        (2018, "Toys", 1, "ball", 10.0, 2, 4.0),
        (2018, "Toys", 2, "car", 10.0, 1, None),
        (2018, "Toys", 3, "doll", 10.0, 1, None),
        (2018, "Home", 1, "kite", 10.0, 1, None),
    )


def test_weight_band_lower_bound_is_inclusive(shop):
    shop.add(
        tables.PRODUCTS,
        "product_id product_weight_g",
        ("light", 499),
        ("heavy", 500),
        ("air", 0),
    )
    for product, freight in (
        ("light", 0),
        ("heavy", 0),
        ("heavy", 10),
        ("heavy", -1),
        ("air", 1),
    ):
        shop.sell("2018-01-01", 30, product=product, freight_value=freight)
    rows = [
        ("Unknown", 0, 1, 0.0, 0.0, 0.0, 1.0),
        ("Unknown", 500, 2, 5.0, 12.5, 10.0, 0.5),
    ]
    shop.expect("freight_by_weight", *rows)


def test_delivery_percentiles_are_not_interpolated(shop):
    for day in range(1, 11):
        shop.sell("2018-01-01", came=f"2018-01-{day:02} 12:00")
    shop.sell("2018-01-02", came="2018-01-01")
    shop.expect("delivery_percentiles", ("SP", 10, 4.5, 8.5, 9.5, 9.5))


def test_delay_is_rounded_up_to_whole_days(shop):
    review_scores = {
        "01-20 00:00:01": 2,
        "01-21": 3,
        "01-20": 5,
        "01-19 00:00:01": 4,
        "03-01": 1,
    }
    for delivered_at, score in review_scores.items():
        shop.sell(
            "2018-01-01", came=f"2018-{delivered_at}", due="2018-01-20", score=score
        )
    shop.expect(
        "delay_vs_review", (0, 2, 4.5, 0.0), (1, 2, 2.5, 0.5), (14, 1, 1.0, 1.0)
    )


def test_negative_duration_excludes_only_the_affected_stage(shop):
    timestamps = {"shipped": "2018-01-02", "came": "2018-01-03", "due": "2018-01-09"}
    shop.sell("2018-01-01", approved="2018-01-01", **timestamps)
    shop.sell("2018-01-01", approved="2018-01-02 06:00", **timestamps)
    stages = [
        ("approval", 2, 15.0, 15.0),
        ("handling", 1, 24.0, 24.0),
        ("transit", 2, 24.0, 24.0),
    ]
    shop.expect(
        "fulfilment_stage_times", *(("2018-01", False, *stage) for stage in stages)
    )


def test_backlog_is_counted_at_midnight(shop):
    shop.sell("2018-01-01", came="2018-01-04", due="2018-01-02")
    shop.sell("2018-01-01 00:00:01", came="2018-01-02 00:00:01")
    shop.sell("2018-01-05 01:00", came="2018-01-06")
    daily_counts = [(1, 1, 0), (2, 2, 0), (3, 1, 1)]
    shop.expect(
        "open_order_backlog",
        *(("SP", date(2018, 1, day), *counts) for day, *counts in daily_counts),
    )


def test_streak_ends_at_exactly_80_percent_on_time_or_on_empty_month(shop):
    for month, on_time_count in (
        ("2017-12", 3),
        ("2018-01", 0),
        ("2018-02", 4),
        ("2018-03", 0),
        ("2018-05", 0),
    ):
        for delivery_day in ["20"] + ["05"] * on_time_count:
            shop.sell(f"{month}-01", came=f"{month}-{delivery_day}", due=f"{month}-10")
    one_month_streaks = [
        ("SP", month, month, 1, 1, 1) for month in ("2018-03", "2018-05")
    ]
    shop.expect(
        "on_time_target_streaks",
        ("SP", "2017-12", "2018-01", 2, 5, 2),
        *one_month_streaks,
    )


def test_seller_scorecard_measures_handover_per_item_and_delivery_and_reviews_per_order(
    shop,
):
    fields = {
        "seller_id": "s",
        "shipping_limit_date": "2018-01-03 00:00:00",
        "due": "2018-01-05",
    }
    shop.sell(
        "2018-01-01",
        1,
        2,
        3,
        shipped="2018-01-04",
        came="2018-01-06",
        score=1,
        **fields,
    )
    shop.sell(
        "2018-01-01", 4, shipped="2018-01-03", came="2018-01-05", score=5, **fields
    )
    shop.repeat_last(tables.ORDER_ITEMS)
    shop.expect("seller_scorecard", ("s", 4, 10.0, 0.75, 2, 0.5, 3.0))


def test_shipping_lanes_count_distinct_orders_and_ignore_negative_transit_times(shop):
    shop.add(tables.SELLERS, "seller_id seller_state", ("s", "MG"), ("s", "BA"))
    fields = {
        "seller_id": "s",
        "freight_value": 2,
        "shipped": "2018-01-03",
        "due": "2018-01-04",
    }
    shop.sell("2018-01-01", 1, 1, came="2018-01-05 12:00", **fields)
    shop.sell("2018-01-01", 1, came="2018-01-02", **fields)
    shop.sell("2018-01-01", 1, to="unlisted", **fields)
    shop.expect("shipping_lanes", ("BA", "SP", 6.0, 2, 0.5, 2.5))


def test_cohort_retention_uses_calendar_months(shop):
    shop.sell("2017-12-31 23:59:59", 10)
    shop.sell("2017-12-01", 5, to="rj")
    shop.sell("2018-01-01", 1)
    shop.sell("2018-01-31", 2)
    shop.sell("2017-01-01", 9, status="cancelled")
    shop.expect(
        "cohort_retention",
        ("2017-12", 0, 2, 2, 1.0, 15.0),
        ("2017-12", 1, 1, 2, 0.5, 3.0),
    )


def test_tied_customers_get_equal_rfm_scores(shop):
    shop.sell("2018-01-09 23:59:59", 10, to="a")
    shop.sell("2018-01-09", 10, to="b")
    shop.sell("2018-01-10", 2, to="c")
    shop.sell("2018-01-01", 3, to="c")
    tied_rows = [(customer, 1, 1, 10.0, 1, 1, 2) for customer in "ab"]
    shop.expect("customer_rfm", *tied_rows, ("c", 0, 2, 5.0, 4, 4, 1))


def test_repurchase_window_ends_at_exactly_90_days_inclusive(shop):
    for customer, repurchased_at in (
        ("a", "2018-04-10"),
        ("b", "2018-04-10 00:00:01"),
        ("c", "2018-01-10"),
    ):
        shop.sell("2018-01-01", to=customer, came="2018-01-10", due="2018-01-09")
        shop.sell(repurchased_at, to=customer, status="cancelled")
    shop.sell("2018-01-01", to="d", came="2018-01-10 00:00:02", due="2018-01-09")
    shop.expect("repurchase_after_late", (2018, True, 3, 1, 1 / 3, 90.0))


def test_frequent_category_sets_require_min_support_of_five_baskets(shop):
    categories = [("kite", "home"), ("pan", "garden")]
    shop.add(tables.PRODUCTS, "product_id product_category_name", *categories)
    for product in ["kite"] * 5 + ["pan"] * 4 + ["ball", "unlisted"]:
        shop.sell("2018-01-01", 0, 0, product=product, status="cancelled")
    singletons = [("Home", 1, 9, 0.9), ("Toys", 1, 6, 0.6)]
    shop.expect("frequent_category_sets", *singletons, ("Home | Toys", 2, 5, 0.5))


def test_referential_integrity_check_never_matches_null_keys(shop):
    shop.add(
        tables.CUSTOMERS,
        "customer_id",
        ("sp",),
        ("idle",),
        ("idle",),
        (None,),
        (None,),
        (None,),
    )
    for customer in ("sp", "sp", "rj", None, "unlisted"):
        shop.sell("2018-01-01", to=customer)
    row = ("shop_orders", "customer_id", "customers", 5, 1, 1, 2, 2, 3)
    shop.expect("key_integrity", row, where="parent_table = 'customers'")


def test_payments_are_reconciled_to_the_cent(shop):
    for amount in (0.3, 0.31, 0.29):
        shop.pay(shop.sell("2018-01-01", 0.1, 0.2), amount)
    shop.sell("2018-01-01")
    shop.pay("unlisted", 5)
    shop.expect(
        "payment_reconciliation",
        ("o2", 0.3, 0.31, 0.01, "overpaid"),
        ("o3", 0.3, 0.29, -0.01, "underpaid"),
        ("o4", 0.0, None, 0.0, "no_payment"),
        ("unlisted", None, 5.0, 5.0, "no_order"),
    )


def test_equal_timestamps_are_not_timeline_faults(shop):
    day = "2018-01-05"
    shop.sell(day, approved=day, shipped=day, came=day, due=day)
    shop.sell(day, shipped=day, came="2018-01-04", status=None)
    shop.repeat_last(tables.ORDERS)
    shop.sell(day, approved="2018-01-04", shipped="2018-01-03", due="2018-01-04")
    faults = {
        "o2": "delivered_before_shipping delivered_before_purchase time_without_delivered",
        "o4": "approved_before_purchase shipped_before_approval estimate_before_purchase "
        "delivered_without_time",
    }
    rows = [
        (order_id, fault)
        for order_id, names in faults.items()
        for fault in names.split()
    ]
    shop.expect("order_timeline_faults", *rows)


def test_price_at_exactly_five_times_median_is_not_an_outlier(shop):
    shop.sell("2018-01-01", 1, 2, 9, 11, 50, 51, 0)
    shop.sell("2018-01-01", 1, 1, 1, 99, product="car")
    shop.expect(
        "price_outliers",
        ("o1", 1, "ball", 1.0, 10.0, 0.1),
        ("o1", 6, "ball", 51.0, 10.0, 5.1),
    )


def test_revenue_audit_accounts_for_every_item(shop):
    shop.add(tables.CUSTOMERS, "customer_id", ("rj",))
    shop.sell("2018-01-01", -1, 2)
    shop.repeat_last(tables.ORDER_ITEMS, order_id="unlisted")
    shop.sell(None, 3)
    shop.sell("2018-01-01", 4, status="Delivered")
    shop.sell("2018-01-01", 5, to="rj")
    shop.repeat_last(tables.ORDERS)
    dropped = {
        "invalid_item": -1.0,
        "no_order": 2.0,
        "no_purchase_time": 3.0,
        "not_delivered": 4.0,
    }
    dropped_rows = [
        (outcome, 1, value, 0, 0.0, 0.0) for outcome, value in dropped.items()
    ]
    counted_rows = [
        ("counted_once", 1, 2.0, 1, 2.0, 2.0),
        ("multiplied", 1, 5.0, 4, 20.0, 20.0),
    ]
    shop.expect("revenue_audit", *dropped_rows, *counted_rows)
