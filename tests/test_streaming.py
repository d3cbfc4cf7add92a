"""Tests for streaming job output after each micro-batch, across restarts and on batch replay."""

from functools import partial
from pathlib import Path

import pytest

from tallyhouse.plans.inputs import load_fact_inputs
from tallyhouse.session import temporary_settings
from tallyhouse.sources import tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import orders, punctuality, reviews
from tallyhouse.streaming.runner import run_available_now, read_feed
from tests.samples import SMALL_SHOP, parse_datetime, make_order, records, update
from tests.support import assert_same_rows, make_df, collect_tuples

DECEMBER_TIMESTAMP = "2017-12-31 23:00:00"
JANUARY_TIMESTAMP = "2018-01-10 10:00:00"
ESTIMATED_DELIVERY_TIMESTAMP = "2018-01-20 00:00:00"


class StreamingJobHarness:
    """Runs a streaming job one batch at a time, restarting it for each batch."""

    def __init__(self, warehouse, job, *source_tables):
        self.warehouse, self.job = warehouse, job
        self.folders = {
            table: Path(warehouse.root, "in", table.name) for table in source_tables
        }
        for input_dir in self.folders.values():
            input_dir.mkdir(parents=True)

    def send(self, *rows, table=None):
        table = table or next(iter(self.folders))
        batch_df = make_df(self.warehouse.spark, table, rows).coalesce(1)
        batch_df.write.mode("append").parquet(str(self.folders[table]))
        self.run()

    def run(self):
        spark = self.warehouse.spark
        streams = [
            read_feed(spark, str(input_dir), table)
            for table, input_dir in self.folders.items()
        ]
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            run_available_now(spark, self.job(*streams, self.warehouse))

    def repeat_last_batch(self):
        """Replay the last batch by simulating a crash between the sink write and the checkpoint commit."""
        for commits_dir in Path(self.warehouse.root, "stream_progress").glob(
            "*/commits"
        ):
            last_commit = max(commits_dir.glob("[0-9]*"))
            for file in (last_commit, *commits_dir.glob(f".{last_commit.name}.crc")):
                file.unlink()
        self.run()

    def stored(self, table, *columns):
        return collect_tuples(self.warehouse.read(table).select(*columns))


@pytest.fixture
def inputs(spark, small_shop):
    return load_fact_inputs(Warehouse(spark, small_shop))


def test_append_facts_keeps_source_duplicates_and_is_idempotent_on_replay(
    warehouse, inputs
):
    harness = StreamingJobHarness(
        warehouse, partial(orders.append_facts, inputs=inputs), tables.ORDERS
    )
    first_order, second_order = SMALL_SHOP[tables.ORDERS][:2]
    harness.send(first_order, second_order)
    harness.send(second_order)
    harness.repeat_last_batch()
    assert sorted(harness.stored(orders.LIVE_FACTS, "price")) == [
        (50,),
        (100,),
        (200,),
        (200,),
    ]


def test_monthly_revenue_reflects_cancellations_and_corrections(warehouse, inputs):
    harness = StreamingJobHarness(
        warehouse, partial(orders.track_revenue, inputs=inputs), tables.ORDER_UPDATES
    )

    def read_monthly_revenue():
        return dict(
            harness.stored(
                orders.LIVE_MONTHLY_REVENUE, "order_yearmonth", "revenue_usd"
            )
        )

    harness.run()
    assert read_monthly_revenue() == {"2018-01": 77.0, "2018-02": 6.0}
    harness.send(
        update(
            1,
            "2018-03-02",
            "2018-03-02",
            make_order("o3", "c1", "cancelled", JANUARY_TIMESTAMP),
        )
    )
    assert read_monthly_revenue() == {"2018-01": 77.0}
    harness.send(
        update(
            2,
            "2018-03-01",
            "2018-04-01",
            make_order("o3", "c1", "delivered", JANUARY_TIMESTAMP),
        ),
        update(
            3,
            "2018-03-01",
            "2018-04-01",
            make_order("o2", "c2", "delivered", DECEMBER_TIMESTAMP),
        ),
    )
    harness.repeat_last_batch()
    assert read_monthly_revenue() == {"2017-12": 44.0, "2018-01": 33.0}


def test_payment_rollup_handles_out_of_order_lines(warehouse):
    harness = StreamingJobHarness(warehouse, orders.track_payments, tables.PAYMENTS)
    later_partition_pos = 5 * orders.PAYMENT_LINES_PER_PARTITION
    columns = "src_pos order_id payment_type payment_value"
    harness.send(*records(columns, (later_partition_pos, "o", "voucher", 0.1)))
    harness.send(
        *records(columns, (1, "o", None, 0.2), (2, "o", "boleto", float("nan")))
    )
    harness.repeat_last_batch()
    rollup = harness.stored(
        orders.LIVE_PAYMENTS, "payment_type", "total_payment", "line_count"
    )
    assert rollup == [("boleto", 0.3, 3)]


def test_status_handles_duplicate_and_out_of_order_updates(warehouse):
    harness = StreamingJobHarness(warehouse, orders.track_status, tables.ORDER_UPDATES)
    latest_update = update(
        1, "2018-03-01", "2018-03-01", make_order("o", "c", None, JANUARY_TIMESTAMP)
    )
    harness.send(latest_update)
    harness.send(
        latest_update,
        update(
            2,
            "2018-01-15",
            "2019-01-01",
            make_order("o", "c", "delivered", JANUARY_TIMESTAMP),
        ),
    )
    expected = (
        "o",
        None,
        parse_datetime("2018-01-15"),
        parse_datetime("2018-03-01"),
        2,
        True,
        201801,
    )
    assert harness.stored(orders.LIVE_STATUS, "*") == [expected]


def test_overdue_orders_are_added_as_watermark_advances_and_removed_when_closed(
    warehouse,
):
    harness = StreamingJobHarness(warehouse, orders.track_overdue, tables.ORDER_UPDATES)

    def send_update_and_read_overdue(update_id, changed_at, order_id, status):
        order = make_order(
            order_id,
            "c",
            status,
            JANUARY_TIMESTAMP,
            estimated=ESTIMATED_DELIVERY_TIMESTAMP,
        )
        harness.send(update(update_id, changed_at, "2018-06-01", order))
        return harness.stored(orders.OVERDUE_ORDERS, "order_id", "overdue_days")

    assert send_update_and_read_overdue(1, "2018-01-11", "o", None) == []
    assert send_update_and_read_overdue(2, "2018-01-23 12:00", None, "created") == [
        ("o", 3)
    ]
    assert send_update_and_read_overdue(3, "2018-01-10", "o", "cancelled") == [("o", 3)]
    assert send_update_and_read_overdue(4, "2018-01-12", "o", "delivered") == []
    assert harness.stored(orders.FEED_WATERMARK, "clock") == [
        (parse_datetime("2018-01-23 12:00"),)
    ]


def test_weekly_windows_exclude_duplicate_and_late_reports(warehouse):
    harness = StreamingJobHarness(
        warehouse, punctuality.watch_on_time_rate, tables.ORDER_UPDATES
    )
    on_time_order = make_order(
        "o",
        "c",
        "delivered",
        JANUARY_TIMESTAMP,
        ESTIMATED_DELIVERY_TIMESTAMP,
        ESTIMATED_DELIVERY_TIMESTAMP,
    )
    order_without_delivery_date = make_order(
        None, "c", "delivered", JANUARY_TIMESTAMP, None, ESTIMATED_DELIVERY_TIMESTAMP
    )
    timely_report = update(1, "2018-01-20 00:00", "2018-01-20 01:00", on_time_order)
    late_report = update(2, "2018-01-10 00:00", "2018-01-20 02:00", on_time_order)
    harness.send(timely_report, late_report)
    harness.send(
        timely_report,
        late_report,
        update(3, "2018-01-19 23:00", "2018-01-22 23:00", order_without_delivery_date),
    )
    harness.repeat_last_batch()
    windows = sorted(harness.stored(punctuality.ON_TIME_WINDOWS, "*"))
    assert windows[0] == (
        parse_datetime("2018-01-13"),
        parse_datetime("2018-01-20"),
        1,
        0,
        True,
    )
    assert [row[2:] for row in windows[1:]] == [(2, 1, True)] * 6 + [(1, 1, False)]
    assert harness.stored(punctuality.LATE_REPORTS, "update_id") == [(2,)]


def test_timely_report_is_counted_when_ingested_five_months_late(warehouse):
    harness = StreamingJobHarness(
        warehouse, punctuality.watch_on_time_rate, tables.ORDER_UPDATES
    )
    for update_id, day in enumerate(["2018-06-01", "2018-06-20", "2018-01-01"]):
        harness.send(
            update(
                update_id,
                day,
                day,
                make_order("o", "c", "delivered", JANUARY_TIMESTAMP),
            )
        )
    assert harness.stored(punctuality.ON_TIME_WINDOWS, "deliveries") == [(1,)] * 21


def test_ingest_reviews_deduplicates_and_quarantines_invalid_records(warehouse):
    harness = StreamingJobHarness(
        warehouse, reviews.ingest_reviews, tables.REVIEW_FILES
    )
    harness.send(
        {"file_id": 1, "content": "review_id,review_score\nr,4\nr,6\nr,\nr,4,x\n"}
    )
    harness.send({"file_id": 2, "content": "review_score,review_id\n4.0,r\n3,r\n"})
    harness.repeat_last_batch()
    assert sorted(harness.stored(reviews.LIVE_REVIEWS, "review_score")) == [
        (3.0,),
        (4.0,),
    ]
    assert_same_rows(
        harness.stored(reviews.REJECTED_RECORDS, "record", "reason"),
        [
            ("r,6", "invalid_score"),
            ("r,", "invalid_score"),
            ("r,4,x", "too_many_fields"),
        ],
    )


def test_alert_is_emitted_once_whether_order_or_review_arrives_first(warehouse):
    harness = StreamingJobHarness(
        warehouse, reviews.alert_on_poor_reviews, tables.ORDERS, tables.REVIEWS
    )
    late_order = make_order(
        "o", "c", "delivered", None, "2018-01-25 00:00:00", ESTIMATED_DELIVERY_TIMESTAMP
    )
    first_review, *later_reviews = records(
        "review_id order_id review_score review_creation_date",
        (None, "o", 2.0, ESTIMATED_DELIVERY_TIMESTAMP),
        ("last moment", "o", 1.0, "2018-02-08 00:00:00"),
        ("too late", "o", 1.0, "2018-02-08 00:00:01"),
        ("too good", "o", 2.5, ESTIMATED_DELIVERY_TIMESTAMP),
    )
    harness.send(first_review, table=tables.REVIEWS)
    harness.send(
        late_order,
        late_order,
        {**late_order, "order_estimated_delivery_date": JANUARY_TIMESTAMP},
    )
    harness.send(first_review, *later_reviews, table=tables.REVIEWS)
    assert_same_rows(
        harness.stored(reviews.SUPPORT_ALERTS, "review_id"), [(None,), ("last moment",)]
    )
