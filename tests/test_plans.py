"""Tests for the physical plan properties that performance at scale depends on."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.catalog import QUERIES
from tallyhouse.operators import facts, lanes
from tallyhouse.operators.cleaning import clean_orders, clean_products
from tallyhouse.operators.facts import build_facts
from tallyhouse.plans.inputs import load_fact_inputs
from tallyhouse.reports.dashboard import year_overview
from tallyhouse.session import temporary_settings
from tallyhouse.sources.warehouse import Warehouse
from tests.support import data_dir, get_final_plan

CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_query_plan(spark, name):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_final_plan(QUERIES[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("delay_vs_review", "shop_orders reviews"),
        (
            "monthly_revenue",
            "shop_orders order_items products category_translation customers",
        ),
    ],
)
def test_reports_scan_only_required_tables(spark, name, needed):
    assert set(re.findall(r"/(\w+)\.parquet", get_query_plan(spark, name))) == set(
        needed.split()
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    plan = get_query_plan(spark, "kpi_summary")
    assert re.search(r"PushedFilters: [^\]]*Equal\w+\(order_status,delivered\)", plan)
    assert "GreaterThan(price,0.0)" in plan
    assert "review_comment_message" not in plan and "shipping_limit_date" not in plan


@pytest.mark.parametrize(
    "name", ["delivered_filter", "rate_extract", "bought_together"]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, name):
    assert not re.search("Python|Cartesian|NestedLoop", get_query_plan(spark, name))


def test_top_products_applies_partial_window_group_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(spark, "top_products_per_category"),
    )


def test_fact_join_shuffles_each_large_input_once(spark):
    inputs = load_fact_inputs(Warehouse(spark, data_dir("sf0.001")))
    with temporary_settings(spark, CLUSTER_SETTINGS):
        plan = get_final_plan(
            build_facts(replace(inputs, translation=broadcast(inputs.translation)))
        )
    assert plan.count("Exchange hashpartitioning") == 8 and plan.count("FileScan") == 7


@pytest.mark.parametrize(
    ("join", "hot_table", "key", "hot_value"),
    [
        ("items", "items", "order_id", "hot"),
        ("items", "orders", "order_id", None),
        ("products", "items", "product_id", "hot"),
        ("products", "products", "product_id", None),
        ("customers", "orders", "customer_id", None),
        ("customers", "customers", "customer_id", "hot"),
        ("payments", "orders", "order_id", "hot"),
        ("reviews", "orders", "order_id", None),
    ],
)
def test_skewed_join_key_is_split_across_partitions_without_aqe(
    spark, monkeypatch, join, hot_table, key, hot_value
):
    monkeypatch.setattr(lanes, "ONE_TASK_BYTES", 0)
    inputs = load_fact_inputs(Warehouse(spark, data_dir("sf0.01")))
    input_dfs = {
        **vars(inputs),
        "orders": clean_orders(inputs.orders),
        "products": clean_products(inputs.products, inputs.translation),
    }
    join_fn, left_table = {
        "items": (facts.with_items, "orders"),
        "products": (facts.with_product, "items"),
        "customers": (facts.with_customer, "orders"),
        "payments": (facts.with_payment, "orders"),
        "reviews": (facts.with_review, "orders"),
    }[join]

    def add_hot_key(table_name):
        df = input_dfs[table_name].dropna(subset=key)
        hot_key = lit(hot_value).cast("string")
        if table_name != hot_table:
            return df.union(df.limit(1).withColumn(key, hot_key))
        return df.withColumn(
            key, when(xxhash64("*") % 3 == 0, hot_key).otherwise(col(key))
        )

    with temporary_settings(spark, CLUSTER_SETTINGS):
        joined = join_fn(add_hot_key(left_table), add_hot_key(join)).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = Counter(
            row.task for row in joined.collect() if row[key] == hot_value
        )
    assert (
        rows_per_task.total() > 100
        and max(rows_per_task.values()) < 0.4 * rows_per_task.total()
    )
