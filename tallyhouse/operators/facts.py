"""Build the item-level fact table: one row per valid item, or per order with no valid items.

Order-level values repeat on every item row. Null join keys match each other and duplicate keys
multiply rows; `quality.integrity` measures how often that happens.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, isnull

from tallyhouse.functions.ids import pack_id, unpack_id
from tallyhouse.functions.times import is_on_time, whole_days_between
from tallyhouse.operators.cleaning import (
    UNKNOWN_CATEGORY,
    clean_order_items,
    clean_orders,
    clean_products,
    has_delivered_status,
    with_item_revenue,
    with_month_labels,
)
from tallyhouse.operators.joins import Sieve, fits_broadcast
from tallyhouse.operators.lanes import Lanes, has_hot_key
from tallyhouse.operators.rates import with_usd_amounts
from tallyhouse.operators.rollups import payment_rollup, review_rollup
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.tables import FACTS, ORDER_ITEMS, ORDERS, Table
from tallyhouse.sources.warehouse import PART_COLUMN

# Columns hashed into the salt, so that rows sharing a hot key are spread across tasks.
_ORDER_KEY_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp")
_ITEM_KEY_COLUMNS = ("order_id", "order_item_id", "product_id", "price")
_ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id")
_PRODUCT_DETAIL_COLUMNS = ("category_en", "product_weight_g")
# Maximum number of null-id products to broadcast for the join to orders without items.
NULL_ID_PRODUCT_THRESHOLD = 10_000


@dataclass(frozen=True)
class FactInputs:
    """The raw tables and exchange rate used to build `table`."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    translation: DataFrame
    customers: DataFrame
    payments: DataFrame
    reviews: DataFrame
    rate: float
    table: Table = FACTS

    def with_extra_columns(self, orders: DataFrame, items: DataFrame) -> "FactInputs":
        """Return inputs that pass extra `orders` and `items` columns through to the fact table.

        A column name that appears in both, or collides with a fact table column, is suffixed with
        `_x` for orders and `_y` for items.
        """
        order_extras = {
            name: dtype for name, dtype in orders.dtypes if name not in ORDERS.types
        }
        item_extras = {
            name: dtype for name, dtype in items.dtypes if name not in ORDER_ITEMS.types
        }
        name_counts = Counter(
            name.lower()
            for name in (*order_extras, *item_extras, *FACTS.columns, PART_COLUMN)
        )
        types, renamed = dict(FACTS.types), []
        for df, extras, suffix in (
            (orders, order_extras, "_x"),
            (items, item_extras, "_y"),
        ):
            new_names = {
                name: name + suffix * (name_counts[name.lower()] > 1) for name in extras
            }
            types |= {new_names[name]: dtype for name, dtype in extras.items()}
            renamed.append(df.withColumnsRenamed(new_names))
        return replace(
            self, orders=renamed[0], items=renamed[1], table=replace(FACTS, types=types)
        )

    def for_orders(self, orders: DataFrame) -> "FactInputs":
        """Return inputs with the large tables prefiltered to a materialized batch of orders.

        Each table is scanned once and is not shuffled. For a large batch, Bloom filter false
        positives leave some rows of other orders, which the joins then drop.
        """
        keys = orders.select("order_id", "customer_id")
        can_broadcast = fits_broadcast(keys)
        order_filter, customer_filter = (
            Sieve.of(keys.select(key), can_broadcast) for key in keys.columns
        )
        return replace(
            self,
            orders=orders,
            items=order_filter.sift(self.items),
            customers=customer_filter.sift(self.customers),
            payments=order_filter.sift(self.payments),
            reviews=order_filter.sift(self.reviews),
        )

    def with_packed_ids(self) -> "FactInputs":
        """Pack ids to reduce shuffle size. Call `unpack_ids` on the resulting fact rows.

        Extra string columns of orders and items may also hold ids, so they are packed too.
        """

        def pack_columns(
            rows: DataFrame, id_columns: Sequence[str] = _ID_COLUMNS
        ) -> DataFrame:
            present_columns = (name for name in rows.columns if name in id_columns)
            return rows.withColumns(
                {name: pack_id(f"`{name}`") for name in present_columns}
            )

        return replace(
            self,
            orders=pack_columns(self.orders, self._possible_ids),
            items=pack_columns(self.items, self._possible_ids),
            products=pack_columns(self.products),
            customers=pack_columns(self.customers),
            payments=pack_columns(self.payments),
            reviews=pack_columns(self.reviews),
        )

    def unpack_ids(self, rows: DataFrame) -> DataFrame:
        """Restore the string ids in fact rows built from `with_packed_ids` inputs."""
        return rows.withColumns(
            {name: unpack_id(f"`{name}`") for name in self._possible_ids}
        )

    @property
    def _possible_ids(self) -> list[str]:
        string_columns = (
            name for name, dtype in self.table.types.items() if dtype == "string"
        )
        return [
            name
            for name in string_columns
            if name in _ID_COLUMNS or name not in FACTS.types
        ]

    def derive(self, rows: DataFrame) -> DataFrame:
        """Add or recompute the derived fact columns.

        Calling this after a shuffle avoids shuffling those columns.
        """
        with_metrics = with_delivery_metrics(with_month_labels(rows))
        return with_usd_amounts(with_item_revenue(with_metrics), self.rate)


def build_facts(inputs: FactInputs) -> DataFrame:
    """Clean and join the raw tables into fact rows.

    Orders with their customers, both rollups and the items are co-partitioned by order. Products
    are joined to items first, so full fact rows are never shuffled. Products are joined last only
    if one product id, or null, has so many duplicates that an order would not fit in one task.
    """
    items = clean_order_items(inputs.items)
    products = clean_products(inputs.products, inputs.translation)
    salting = Lanes.plan(inputs.orders, items, "order_id")
    orders = (
        with_customer(clean_orders(inputs.orders), inputs.customers)
        .transform(salting.enter, _ORDER_KEY_COLUMNS)
        .transform(salting.attach, inputs.payments, payment_rollup)
        .transform(salting.attach, inputs.reviews, review_rollup)
    )

    def join_to_orders(line_items: DataFrame) -> DataFrame:
        return salting.leave(salting.join(orders, line_items, _ITEM_KEY_COLUMNS))

    null_id_products = products.filter(isnull("product_id")).select(
        *_PRODUCT_DETAIL_COLUMNS
    )
    null_id_rows = null_id_products.head(NULL_ID_PRODUCT_THRESHOLD + 1)
    if len(null_id_rows) > NULL_ID_PRODUCT_THRESHOLD or has_hot_key(
        products, "product_id"
    ):
        joined = with_product(join_to_orders(items), products, sold=items)
    else:
        joined = _join_null_id_products(
            join_to_orders(with_product(items, products)), null_id_rows
        )
    return inputs.table.conform(inputs.derive(joined))


def _join_null_id_products(rows: DataFrame, null_id_rows: list[Row]) -> DataFrame:
    """Join orders without items, whose product id is null, to the products with a null id."""
    if null_id_rows:
        schema = "_lacks_item boolean, _category_en string, _product_weight_g double"
        lookup = create_small_df(
            rows.sparkSession, [(True, *row) for row in null_id_rows], schema
        )
        # Every valid item has a price, so a null price identifies an order without items.
        rows = (
            rows.join(broadcast(lookup), isnull("price") == col("_lacks_item"), "left")
            .withColumns(
                {name: coalesce(name, f"_{name}") for name in _PRODUCT_DETAIL_COLUMNS}
            )
            .drop(*lookup.columns)
        )
    return rows.fillna({"category_en": UNKNOWN_CATEGORY})


def with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Left join orders to their items; an order without items keeps one row."""
    salting = Lanes.plan(orders, items, "order_id")
    return salting.leave(
        salting.join(
            salting.enter(orders, _ORDER_KEY_COLUMNS), items, _ITEM_KEY_COLUMNS
        )
    )


def with_product(
    rows: DataFrame, products: DataFrame, sold: DataFrame | None = None
) -> DataFrame:
    """Add category and weight from cleaned products; unmatched rows get the category 'Unknown'.

    If `rows` is expensive to compute, pass the items as `sold` to detect hot keys there instead.
    """
    details = products.select("product_id", *_PRODUCT_DETAIL_COLUMNS)
    salting = Lanes.plan(
        sold or rows, details, "product_id", unseen_nulls=sold is not None
    )
    joined = salting.leave(
        salting.join(salting.enter(rows, _ITEM_KEY_COLUMNS), details, details.columns)
    )
    return joined.fillna({"category_en": UNKNOWN_CATEGORY})


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's city and state, producing one row per matching customer record."""
    locations = customers.select("customer_id", "customer_city", "customer_state")
    salting = Lanes.plan(orders, locations, "customer_id")
    return salting.leave(
        salting.join(
            salting.enter(orders, _ORDER_KEY_COLUMNS), locations, locations.columns
        )
    )


def with_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the rollup of each order's payment lines."""
    return _with_rollup(orders, payments, payment_rollup)


def with_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's mean review score."""
    return _with_rollup(orders, reviews, review_rollup)


def _with_rollup(
    orders: DataFrame, table: DataFrame, rollup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    salting = Lanes.plan(orders, None, "order_id")
    return salting.leave(
        salting.attach(salting.enter(orders, _ORDER_KEY_COLUMNS), table, rollup)
    )


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add actual and estimated delivery times in whole days, and an on-time flag."""
    purchased_at = col("order_purchase_timestamp")
    delivered_at = col("order_delivered_customer_date")
    estimated_delivery = col("order_estimated_delivery_date")
    return orders.withColumns(
        {
            "delivery_days": whole_days_between(purchased_at, delivered_at),
            "estimated_days": whole_days_between(purchased_at, estimated_delivery),
            "on_time": is_on_time(delivered_at, estimated_delivery),
        }
    )


def filter_delivered(facts: DataFrame) -> DataFrame:
    """Keep rows whose status is exactly 'delivered'. Only these count as revenue."""
    return facts.filter(has_delivered_status())


def filter_known_category(facts: DataFrame) -> DataFrame:
    """Keep rows whose product has a known category."""
    return facts.filter(col("category_en") != UNKNOWN_CATEGORY)


def filter_by_year(rows: DataFrame, year: int | None) -> DataFrame:
    """Filter by purchase year, if one is given. On the stored table this prunes partitions."""
    return rows if year is None else rows.filter(col("order_year") == year)
