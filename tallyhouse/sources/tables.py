"""Names, schemas and partitioning of the raw tables, the feeds and the fact table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, Spark column types and partition columns."""

    name: str
    types: Mapping[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the table's columns from `df`, filling missing columns with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            [
                (
                    f"`{name}`"
                    if name in input_columns
                    else f"CAST(NULL AS {dtype}) AS `{name}`"
                )
                for name, dtype in self.types.items()
            ]
        )


ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASUREMENT_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
# The "lenght" misspelling comes from the shop's export.
PRODUCT_LISTING_COUNT_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)

ORDERS = Table(
    "shop_orders",
    dict.fromkeys(
        ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS), "string"
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
)
CUSTOMERS = Table(
    "customers",
    dict.fromkeys(
        ("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
        "string",
    ),
)
PRODUCTS = Table(
    "products",
    {
        "product_id": "string",
        "product_category_name": "string",
        **dict.fromkeys(PRODUCT_LISTING_COUNT_COLUMNS, "int"),
        **dict.fromkeys(PRODUCT_MEASUREMENT_COLUMNS, "double"),
    },
)
SELLERS = Table(
    "sellers",
    dict.fromkeys(
        ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"), "string"
    ),
)
PAYMENTS = Table(
    "payments",
    {
        "src_pos": "bigint",
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
)
REVIEWS = Table(
    "reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "double",
        "review_comment_message": "string",
        "review_creation_date": "string",
    },
)
CATEGORY_TRANSLATION = Table(
    "category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
)
RAW_TABLES = (
    ORDERS,
    ORDER_ITEMS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    PAYMENTS,
    REVIEWS,
    CATEGORY_TRANSLATION,
)

EXCHANGE_RATES = Table("exchange_rates", {"currency_pair": "string", "rate": "double"})
RATE_PAGES = Table(
    "rate_pages",
    {
        "page_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "html": "string",
    },
)
ORDER_UPDATES = Table(
    "order_updates",
    {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **ORDERS.types,
    },
)
REVIEW_FILES = Table(
    "review_files",
    {"file_id": "bigint", "received_at": "timestamp_ntz", "content": "string"},
)

FACTS = Table(
    "analytics_master",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "timestamp_ntz"),
        "order_year": "int",
        "order_month": "int",
        "order_month_name": "string",
        "order_yearmonth": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
        "item_revenue": "double",
        "shipping_pct": "double",
        "category_en": "string",
        "product_weight_g": "double",
        "customer_city": "string",
        "customer_state": "string",
        "payment_type": "string",
        "payment_installments": "int",
        "total_payment": "double",
        "review_score": "double",
        "delivery_days": "int",
        "estimated_days": "int",
        "on_time": "boolean",
        "item_revenue_usd": "double",
        "price_usd": "double",
    },
    partition_by=("order_year", "order_month"),
)
