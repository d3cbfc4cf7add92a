"""Sample test data. All rows and injected data quality issues are synthetic."""

import random
from datetime import datetime

from tallyhouse.sources import tables
from tests.support import data_dir, read_tables


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_order(
    order_id, customer_id, status, purchased, delivered=None, estimated=None
) -> dict:
    """Build a row for the orders table."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": purchased,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimated,
    }


def update(update_id: int, changed_at: str, received_at: str, new_state: dict) -> dict:
    """Build a row for the order update feed."""
    timestamps = {
        "changed_at": parse_datetime(changed_at),
        "received_at": parse_datetime(received_at),
    }
    return {"update_id": update_id, **timestamps, **new_state}


def make_rate_page(
    page_id: int, fetched_at: str, result_text: str, status: int = 200
) -> dict:
    """Build a row for a currency converter page that displays `result_text` as its result."""
    html = f'<p><span class="ccOutputRslt">{result_text}</span></p>'
    return {
        "page_id": page_id,
        "fetched_at": parse_datetime(fetched_at),
        "http_status": status,
        "html": html,
    }


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


SMALL_SHOP = {
    tables.ORDERS: [
        make_order(
            "o1",
            "c1",
            "delivered",
            "2018-01-10 10:00:00",
            "2018-01-15 09:00:00",
            "2018-01-20 00:00:00",
        ),
        make_order(
            "o2",
            "c2",
            "delivered",
            "2018-01-20 08:00:00",
            "2018-01-30 12:00:00",
            "2018-01-30 00:00:00",
        ),
        make_order(
            "o3", "c1", "delivered", "2018-02-01 00:00:00", None, "2018-02-10 00:00:00"
        ),
        make_order(
            "o4", "c9", "cancelled", "2018-02-05 00:00:00", None, "2018-02-15 00:00:00"
        ),
        make_order("o5", "c1", "delivered", "bad"),
    ],
    tables.ORDER_ITEMS: records(
        "order_id product_id price freight_value",
        ("o1", "p1", 100.0, 10.0),
        ("o1", "p2", 50.0, 5.0),
        ("o2", "p1", 200.0, 20.0),
        ("o2", "p2", 0.0, 5.0),
        ("o3", "p3", 30.0, 0.0),
        ("o4", "p1", 10.0, None),
        ("o5", "p1", 10.0, 1.0),
    ),
    tables.PRODUCTS: records(
        "product_id product_category_name",
        ("p1", "jardim_lazer"),
        ("p2", "pc_gamer"),
        ("p3", None),
    ),
    tables.CATEGORY_TRANSLATION: records(
        "product_category_name product_category_name_english",
        ("jardim_lazer", "garden_leisure"),
    ),
    tables.CUSTOMERS: records("customer_id customer_state", ("c1", "SP"), ("c2", "RJ")),
    tables.PAYMENTS: records(
        "src_pos order_id payment_type payment_installments payment_value",
        (1, "o1", None, 1, 15.0),
        (2, "o1", "credit_card", 3, 150.0),
        (3, "o2", "boleto", 1, 220.0),
        (4, "o3", "not_defined", 1, 30.0),
    ),
    tables.REVIEWS: records(
        "order_id review_score",
        ("o1", 5.0),
        ("o1", 4.0),
        ("o2", 2.0),
        ("o2", 6.0),
        ("o4", 1.0),
    ),
}


def make_dirty_tables() -> dict[tables.Table, list[dict]]:
    """Load the smallest dataset and inject key skew, nulls, mismatched values and duplicates."""
    rng = random.Random(7)
    rows_by_table = read_tables(data_dir("sf0.001"))
    skewed_columns = {
        tables.ORDERS: ["customer_id"],
        tables.ORDER_ITEMS: ["order_id", "product_id", "seller_id"],
        tables.ORDER_UPDATES: ["order_id"],
    }
    unique_updates = {
        row["update_id"]: row for row in rows_by_table[tables.ORDER_UPDATES]
    }
    rows_by_table[tables.ORDER_UPDATES] = list(unique_updates.values())

    for table in (*tables.RAW_TABLES, tables.ORDER_UPDATES):
        rows = rows_by_table[table]
        hot_key_row = dict(rows[0])
        columns_to_corrupt = [
            name
            for name, dtype in table.types.items()
            if dtype in ("string", "int", "double")
        ]
        for row in rows:
            for name in columns_to_corrupt:
                random_value = rng.random()
                if random_value < 0.02:
                    row[name] = None
                elif random_value < 0.06:
                    row[name] = rng.choice(rows)[name]
                elif random_value < 0.36 and name in skewed_columns.get(table, []):
                    row[name] = hot_key_row[name]
        if table is not tables.PAYMENTS:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return rows_by_table
