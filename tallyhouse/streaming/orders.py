"""Streaming jobs that maintain live tables from orders, order updates and payment lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    max_by,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.numbers import sum_cents
from tallyhouse.functions.times import month_key, parse_time, whole_days_between
from tallyhouse.operators.cleaning import DELIVERED, has_delivered_status
from tallyhouse.operators.facts import FactInputs, build_facts, filter_delivered
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.rollups import (
    get_latest_updates,
    payment_rollup,
    update_version,
)
from tallyhouse.reports.dashboard import MONTH_COLUMNS
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import FACTS, ORDERS, Table
from tallyhouse.sources.warehouse import BATCH_ID_COLUMN, Warehouse
from tallyhouse.streaming.runner import write_foreach_batch, upsert_to

CLOSED_STATUSES = (DELIVERED, "cancelled", "unavailable")
# Rollups are partitioned by the position of each order's first payment line in the export.
PAYMENT_LINES_PER_PARTITION = 10_000_000

_MONTH_TYPES = {"order_yearmonth": "string", "order_year": "int", "order_month": "int"}
_OPEN_ORDER_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "estimated_at": "timestamp_ntz",
}

LIVE_FACTS = Table(
    "live_analytics_master",
    {**FACTS.types, BATCH_ID_COLUMN: "bigint"},
    ("order_year", BATCH_ID_COLUMN),
)
ORDER_REVENUE = Table(
    "order_revenue",
    {"order_id": "string", "cents": "bigint", **_MONTH_TYPES},
    FACTS.partition_by,
)
LIVE_MONTHLY_REVENUE = Table(
    "live_monthly_revenue",
    {**_MONTH_TYPES, "revenue_usd": "double", "order_count": "bigint"},
)
LIVE_PAYMENTS = Table(
    "live_payment_rollup",
    {
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "int",
        "total_payment": "double",
        "line_count": "bigint",
        "block": "bigint",
    },
    partition_by=("block",),
)
LIVE_STATUS = Table(
    "live_order_status",
    {
        "order_id": "string",
        "order_status": "string",
        "first_changed_at": "timestamp_ntz",
        "last_changed_at": "timestamp_ntz",
        "update_count": "bigint",
        "was_delivered": "boolean",
        "month": "int",
    },
    partition_by=("month",),
)
OPEN_ORDERS = Table("open_orders", {**_OPEN_ORDER_TYPES, "month": "int"}, ("month",))
# Single-row table. The constant partition allows staged rewrites, so a crash cannot lose the row.
FEED_WATERMARK = Table(
    "feed_clock", {"clock": "timestamp_ntz", "feed": "int"}, ("feed",)
)
OVERDUE_ORDERS = Table("overdue_orders", {**_OPEN_ORDER_TYPES, "overdue_days": "int"})


def append_facts(
    orders: DataFrame, warehouse: Warehouse, inputs: FactInputs
) -> list[DataStreamWriter]:
    """Enrich incoming orders from the static `inputs` and append them to `LIVE_FACTS`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts = build_facts(inputs.for_orders(batch_df))
        warehouse.append_batch(LIVE_FACTS, facts, batch_id, inputs.derive)

    return [write_foreach_batch(orders, warehouse, LIVE_FACTS, "append", process_batch)]


def track_revenue(
    updates: DataFrame, warehouse: Warehouse, inputs: FactInputs
) -> list[DataStreamWriter]:
    """Incrementally update `LIVE_MONTHLY_REVENUE` as the orders in `inputs` change.

    `ORDER_REVENUE` stores the revenue of each delivered order and is initialized from the export.
    Each micro-batch replaces the rows for its orders and re-aggregates only the months that
    those orders are removed from or added to.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changed_orders = batch_df.select(ORDERS.columns)
        changed_keys = broadcast_if_small(changed_orders.select("order_id"))
        new_revenue = materialize(_order_revenue(inputs.for_orders(changed_orders)))
        existing_revenue = warehouse.read_for_update(ORDER_REVENUE)
        affected_revenue = existing_revenue.join(
            changed_keys, "order_id", "semi"
        ).unionByName(new_revenue)
        year_month = col("order_year") * 100 + col("order_month")
        is_affected_month = year_month.isin(
            affected_revenue.agg(collect_set(year_month)).first()[0]
        )
        updated_revenue = (
            existing_revenue.filter(is_affected_month)
            .join(changed_keys, "order_id", "anti")
            .unionByName(new_revenue)
        )
        unaffected_months = warehouse.read(LIVE_MONTHLY_REVENUE).filter(
            ~is_affected_month
        )
        # Write the report first: after the merge, a retry cannot recover the orders' old months.
        report = materialize(
            _monthly_revenue(updated_revenue).unionByName(unaffected_months)
        )
        warehouse.replace(LIVE_MONTHLY_REVENUE, report.coalesce(1))
        warehouse.merge(ORDER_REVENUE, new_revenue, ["order_id"], changed_orders)

    if not warehouse.has(ORDER_REVENUE):
        warehouse.replace(ORDER_REVENUE, _order_revenue(inputs))
    if not warehouse.has(LIVE_MONTHLY_REVENUE):
        order_revenue = warehouse.read_for_update(ORDER_REVENUE)
        warehouse.replace(LIVE_MONTHLY_REVENUE, _monthly_revenue(order_revenue))
    latest_updates = get_latest_updates(updates.filter(isnotnull("order_id")))
    return [
        write_foreach_batch(
            latest_updates, warehouse, LIVE_MONTHLY_REVENUE, "update", process_batch
        )
    ]


def _monthly_revenue(order_revenue: DataFrame) -> DataFrame:
    revenue = (F.sum("cents") / 100).alias("revenue_usd")
    return order_revenue.groupBy(MONTH_COLUMNS).agg(
        revenue, count("order_id").alias("order_count")
    )


def _order_revenue(inputs: FactInputs) -> DataFrame:
    grouped_by_order = filter_delivered(build_facts(inputs)).groupBy(
        "order_id", *MONTH_COLUMNS
    )
    return grouped_by_order.agg(sum_cents("item_revenue_usd").alias("cents"))


def track_payments(payments: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Upsert each order's payment rollup into `LIVE_PAYMENTS`."""
    partition_key = floor(F.min("src_pos") / PAYMENT_LINES_PER_PARTITION)
    rollup = payment_rollup(
        payments, count("*").alias("line_count"), partition_key.alias("block")
    )
    return [upsert_to(rollup, warehouse, LIVE_PAYMENTS, "order_id")]


def track_status(updates: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Deduplicate updates and upsert each order's latest status into `LIVE_STATUS`."""
    status = (
        updates.filter(isnotnull("order_id"))
        .select("update_id", "order_id", "order_status", "changed_at")
        .dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            max_by("order_status", update_version()).alias("order_status"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
            count("*").alias("update_count"),
            bool_or(has_delivered_status()).alias("was_delivered"),
        )
        .withColumn("month", month_key("first_changed_at"))
    )
    return [upsert_to(status, warehouse, LIVE_STATUS, "order_id")]


def track_overdue(updates: DataFrame, warehouse: Warehouse) -> list[DataStreamWriter]:
    """Maintain `OVERDUE_ORDERS`: open orders with an estimated delivery before the feed watermark.

    The watermark is the latest `changed_at` seen. `OPEN_ORDERS` excludes closed orders, so the
    cost of recomputing the list as the watermark advances does not grow with the order history.
    """
    is_closed = coalesce(col("order_status").isin(*CLOSED_STATUSES), lit(False))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _advance_watermark(
            warehouse, batch_df.select(F.max("changed_at").alias("clock"))
        )
        changed_orders = batch_df.filter(isnotnull("order_id"))
        open_orders = (
            changed_orders.withColumn(
                "estimated_at", parse_time("order_estimated_delivery_date")
            )
            .filter(~is_closed & isnotnull("estimated_at"))
            .withColumn("month", month_key("estimated_at"))
        )
        warehouse.merge(OPEN_ORDERS, open_orders, ["order_id"], changed_orders)

        watermark = warehouse.read(FEED_WATERMARK).select(F.max("clock")).scalar()
        overdue = warehouse.read(OPEN_ORDERS).filter(col("estimated_at") < watermark)
        overdue = overdue.withColumn(
            "overdue_days", whole_days_between("estimated_at", watermark)
        )
        warehouse.replace(OVERDUE_ORDERS, overdue.select(OVERDUE_ORDERS.columns))

    return [
        write_foreach_batch(
            get_latest_updates(updates),
            warehouse,
            OVERDUE_ORDERS,
            "update",
            process_batch,
        )
    ]


def _advance_watermark(warehouse: Warehouse, batch_watermark: DataFrame) -> None:
    if warehouse.has(FEED_WATERMARK):
        new_watermark = greatest("clock", batch_watermark.scalar())
        warehouse.rewrite(
            FEED_WATERMARK, lambda df: df.withColumn("clock", new_watermark)
        )
    else:
        warehouse.replace(FEED_WATERMARK, batch_watermark.withColumn("feed", lit(0)))
