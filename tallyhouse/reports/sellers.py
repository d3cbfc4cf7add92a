"""Revenue, delivery performance and review scores by seller and by shipping lane.

Items are pre-aggregated by order and seller, so a multi-seller order counts once per seller and
a high-volume seller's rows are distributed by order, which limits skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tallyhouse.functions.numbers import true_fraction, sum_money, sum_to_cent
from tallyhouse.functions.times import days_between, parse_time
from tallyhouse.operators.filters import filter_not_null
from tallyhouse.operators.joins import attach
from tallyhouse.operators.rollups import get_min_per_key
from tallyhouse.operators.summary import deduplicate_items


def seller_scorecard(summary: DataFrame, items: DataFrame) -> DataFrame:
    """Return delivered revenue, late shipment and delivery rates, and mean review per seller."""
    seller_items = filter_not_null(deduplicate_items(items), "seller_id")
    delivered_items = attach(
        seller_items, summary.filter("is_delivered"), "order_id", how="inner"
    )
    is_shipped_late = col("shipped_at") > parse_time("shipping_limit_date")
    per_order = delivered_items.groupBy("seller_id", "order_id").agg(
        count("*").alias("items"),
        sum_money("item_revenue").alias("revenue"),
        count(is_shipped_late).alias("timed"),
        count_if(is_shipped_late).alias("missed"),
        F.max("is_late").alias("is_late"),
        F.max("review_score").alias("review_score"),
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("items").alias("item_count"),
        sum_to_cent("revenue").alias("revenue_brl"),
        try_divide(F.sum("missed"), F.sum("timed")).alias("missed_handover_share"),
        count("*").alias("order_count"),
        true_fraction("is_late").alias("late_share"),
        avg("review_score").alias("avg_review"),
    )


def shipping_lanes(
    summary: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return freight, transit time and late delivery rate by seller state and customer state."""
    seller_states = filter_not_null(
        get_min_per_key(sellers, "seller_id", "seller_state"), "seller_state"
    )
    shipments = (
        attach(deduplicate_items(items), seller_states, "seller_id", how="inner")
        .groupBy("order_id", "seller_state")
        .agg(sum_money("freight_value").alias("freight"))
    )
    orders = filter_not_null(summary.filter("is_delivered"), "customer_state")
    transit_days = days_between("shipped_at", "delivered_at")
    return (
        shipments.join(orders, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            sum_to_cent("freight").alias("freight_brl"),
            count("*").alias("order_count"),
            true_fraction("is_late").alias("late_share"),
            avg(when(transit_days >= 0, transit_days)).alias("avg_transit_days"),
        )
    )
