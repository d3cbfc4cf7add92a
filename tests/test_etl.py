"""Test ingestion, the end-to-end batch job and the CLI."""

import csv

import pytest
from tallyhouse.plans import ingest
from tallyhouse.quality.quarantine import get_quarantine_table, quarantine_rejects
from tallyhouse.sources import tables
from tallyhouse.sources.review_drops import write_review_files
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.orders import LIVE_STATUS
from tests.samples import SMALL_SHOP, make_rate_page, records, update
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def pages(spark):
    return make_df(
        spark, tables.RATE_PAGES, [make_rate_page(1, "2018-01-01", "0.2 USD")]
    )


def test_load_counts_reconcile_and_rerun_overwrites_malformed_records(
    warehouse, tmp_path, caplog
):
    malformed_table = ingest.get_malformed_records_table(tables.PAYMENTS)
    csv_path = tmp_path / "payments.csv"
    csv_path.write_text("order_id,payment_value\na,1\nb,(2)\nc,3,50\n")
    report = ingest.ingest_exports(warehouse, str(tmp_path))
    assert (
        "payments: 2 rows, 2 columns, 1 records set aside, 1 unreadable" in caplog.text
    )
    assert collect_tuples(ingest.reconcile_load_counts(warehouse, report)) == [
        ("payments", 3, 1, 2, 2, 1, 1, 2)
    ]
    assert collect_tuples(warehouse.read(malformed_table)) == [
        ("payments", f"file:{csv_path}", "c,3,50")
    ]
    csv_path.write_text("order_id,payment_value\nc,3.50\n")
    ingest.ingest_exports(warehouse, str(tmp_path))
    assert warehouse.read(malformed_table).isEmpty()


@pytest.mark.parametrize(
    ("newest", "expected"),
    [
        (
            [
                make_rate_page(2, "2018-02-01", "0.4"),
                make_rate_page(3, "2018-02-01", "0.5"),
            ],
            0.5,
        ),
        ([make_rate_page(2, "2018-02-01", "0.4", status=503)], 0.2),
        ([make_rate_page(2, "2018-02-01", "n/a")], 0.2),
    ],
)
def test_refresh_rate_uses_only_latest_page(spark, warehouse, caplog, newest, expected):
    pages_df = make_df(
        spark, tables.RATE_PAGES, [make_rate_page(9, "2018-01-01", "0.3"), *newest]
    )
    ingest.refresh_rate(warehouse, pages_df)
    assert collect_tuples(warehouse.read(tables.EXCHANGE_RATES)) == [
        ("BRL_USD", expected)
    ]
    assert ("fallback" in caplog.text) == (expected == 0.2)


def test_review_columns_are_mapped_by_each_file_header(spark, warehouse, tmp_path):
    files = records(
        "file_id content",
        (
            1,
            'channel,review_score,review_id\r\n\r\nweb,five,"NA"\r\napp,4.5\r\nweb,1,r2,\r\n',
        ),
        (2, 'review_comment_message,order_id\n" a\r\n""b"" ",o1'),
        (3, "review_id\n"),
        (4, ""),
    )
    landing_dir = str(tmp_path / "with space")
    for _ in range(2):
        write_review_files(make_df(spark, tables.REVIEW_FILES, files), landing_dir)
        ingest.load_review_drops(warehouse, landing_dir)
    assert_same_rows(
        collect_tuples(warehouse.read(ingest.REVIEW_RECORDS)),
        [
            (1, None, None, None, None, None),
            (1, None, None, 4.5, None, None),
            (2, None, "o1", None, ' a\r\n"b" ', None),
        ],
    )
    assert collect_tuples(warehouse.read(ingest.MALFORMED_REVIEWS)) == [
        (1, "web,1,r2,")
    ]


def test_quarantine_stores_full_rows_and_is_idempotent(spark, small_shop, warehouse):
    for _ in range(2):
        rejects_df = quarantine_rejects(Warehouse(spark, small_shop), warehouse)
    assert rejects_df.count() == 4
    quarantined_df = warehouse.read(get_quarantine_table(tables.ORDER_ITEMS))
    expected = [("p2", 0.0, "nonpositive_price"), ("p1", 10.0, "missing_freight")]
    assert_same_rows(
        collect_tuples(quarantined_df.select("product_id", "price", "reason")), expected
    )
