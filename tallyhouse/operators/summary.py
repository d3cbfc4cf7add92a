"""Build the order summary, a counterpart to the fact table with one row per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, when, zeroifnull

from tallyhouse.functions.numbers import sum_to_cent
from tallyhouse.operators.cleaning import (
    clean_order_items,
    clean_orders,
    has_delivered_status,
)
from tallyhouse.operators.joins import attach
from tallyhouse.operators.rollups import payment_rollup, review_rollup, get_min_per_key

_STAGE_TIMESTAMP_COLUMNS = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "shipped_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
    "estimated_at": "order_estimated_delivery_date",
}


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Drop exact duplicate rows and clean the remaining items."""
    return clean_order_items(items.distinct())


def summarise_orders(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Aggregate the raw tables to one row per order with timestamps, value, payment and score.

    Duplicate orders are merged by taking the minimum of each value. Every joined table is unique
    on its join key, so Spark eliminates the join when none of its columns is selected.
    """
    deduplicated_orders = (
        clean_orders(orders)
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            bool_or(has_delivered_status()).alias("is_delivered"),
            *(
                F.min(source).alias(name)
                for name, source in _STAGE_TIMESTAMP_COLUMNS.items()
            ),
        )
    )
    item_totals = (
        deduplicate_items(items)
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            sum_to_cent("item_revenue").alias("value_brl"),
            sum_to_cent("freight_value").alias("freight_brl"),
        )
    )
    joined = (
        deduplicated_orders.join(item_totals, "order_id", "left")
        .join(payment_rollup(payments), "order_id", "left")
        .join(review_rollup(reviews), "order_id", "left")
    )
    customer_states = get_min_per_key(customers, "customer_id", "customer_state")
    is_late = when(col("is_delivered"), col("delivered_at") > col("estimated_at"))
    return attach(joined, customer_states, "customer_id").select(
        "order_id",
        "customer_id",
        "customer_state",
        "is_delivered",
        *_STAGE_TIMESTAMP_COLUMNS,
        is_late.alias("is_late"),
        *(
            zeroifnull(name).alias(name)
            for name in ("item_count", "value_brl", "freight_brl")
        ),
        "payment_type",
        "payment_installments",
        "total_payment",
        "review_score",
    )
