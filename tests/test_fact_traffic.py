"""Test which data is shuffled by the fact table join."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.operators import facts, joins, lanes
from tallyhouse.plans.inputs import load_fact_inputs, load_facts
from tallyhouse.session import temporary_settings
from tallyhouse.sources import tables
from tallyhouse.sources.warehouse import Warehouse
from tests.samples import make_dirty_tables
from tests.support import assert_same_rows, shuffles, collect_tuples


@pytest.fixture
def inputs(spark, small_shop):
    """Yield the `small_shop` fact inputs with automatic broadcast joins disabled to simulate large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield load_fact_inputs(Warehouse(spark, small_shop))


def test_large_batch_prefilters_inputs_without_shuffle(inputs, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    filtered = inputs.for_orders(inputs.orders.filter("order_id = 'o1'"))
    assert not any(
        map(
            shuffles,
            (filtered.items, filtered.customers, filtered.payments, filtered.reviews),
        )
    )
    assert filtered.items.count() < inputs.items.count()
    expected_df = facts.build_facts(inputs).filter("order_id = 'o1'")
    assert_same_rows(
        collect_tuples(facts.build_facts(filtered)), collect_tuples(expected_df)
    )


def test_join_never_shuffles_order_and_item_columns_together(inputs):
    exchanges = shuffles(facts.build_facts(inputs))
    assert exchanges and not any(
        {"order_status", "seller_id"} <= columns for columns, _ in exchanges
    )


def test_extra_order_columns_are_not_shuffled_per_item(inputs):
    extended_inputs = inputs.with_extra_columns(
        inputs.orders.selectExpr("*", "upper(order_status) AS note"),
        inputs.items.selectExpr("*", "upper(seller_id) AS note"),
    )
    order_note_shuffles = [
        columns
        for columns, _ in shuffles(facts.build_facts(extended_inputs))
        if "note_x" in columns
    ]
    assert order_note_shuffles and not any(
        "note_y" in columns for columns in order_note_shuffles
    )


def test_stored_tables_use_zstd_compression(inputs, warehouse):
    warehouse.replace(tables.ORDERS, inputs.orders)
    (parquet_path,) = Path(warehouse.path(tables.ORDERS)).glob("*.parquet")
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.usefixtures("inputs")
def test_load_facts_does_not_shuffle_derived_columns(spark, small_shop):
    shuffled_columns = set().union(
        *(columns for columns, _ in shuffles(load_facts(spark, small_shop)))
    )
    assert "price" in shuffled_columns and not shuffled_columns & {
        "item_revenue",
        "order_yearmonth",
        "on_time",
    }
