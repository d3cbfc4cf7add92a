"""Propagate a corrected export of one raw table to the stored fact table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, xxhash64, zeroifnull

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.joins import Sieve, union_all
from tallyhouse.plans.incremental import derive_anew, with_applied_updates
from tallyhouse.plans.inputs import load_matching_fact_inputs
from tallyhouse.scratch import materialize, scratch_tables
from tallyhouse.sources.tables import (
    CUSTOMERS,
    FACTS,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCTS,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The tables that support corrections, each mapped to its join key with the fact table.
JOIN_KEYS = {
    ORDER_ITEMS: "order_id",
    PAYMENTS: "order_id",
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
}
# Orders whose fact rows are out of sync with the raw tables. Empty unless a run was interrupted.
STALE_ORDERS = Table(
    "stale_orders", {"order_id": "string", "order_year": "int"}, ("order_year",)
)
_DIGEST_COLUMNS = ("first_half", "second_half")


class CorrectionStats(NamedTuple):
    """Counts of rows added and removed by a correction. An updated row counts as both."""

    added: int
    removed: int


def apply_corrected_table(
    warehouse: Warehouse, table: Table, corrected: DataFrame
) -> CorrectionStats:
    """Overwrite a raw table and recompute the fact rows of the affected orders only.

    Changes are detected by comparing 128-bit row hashes. The comparison counts duplicates, treats
    NaN as null and is null-safe. The affected orders are recorded before the raw table is
    overwritten, so an interrupted run can be retried. The operation is idempotent.
    """
    join_key = JOIN_KEYS[table]
    facts = warehouse.read_for_update(FACTS)
    evolved_table = Table(table.name, {**table.types, **dict(corrected.dtypes)})
    with scratch_tables(warehouse.spark) as write_scratch:
        corrected = write_scratch(corrected)
        if warehouse.has(table):
            changes, changed_keys = _diff_tables(
                warehouse.read(evolved_table),
                evolved_table.conform(corrected),
                join_key,
            )
            stale_rows = Sieve.of(changed_keys).matching(facts)
        else:
            changes, stale_rows = corrected.select(lit(1).alias("surplus")), facts
        count_aggs = (
            F.sum(greatest(sign * col("surplus"), lit(0))) for sign in (1, -1)
        )
        totals = changes.agg(*map(zeroifnull, count_aggs)).first()
        log.info("%s: %d rows added, %d removed", table.name, *totals)

        stale_rows = materialize(STALE_ORDERS.conform(stale_rows).distinct())
        warehouse.merge(STALE_ORDERS, stale_rows, ["order_id"])
        warehouse.replace(table, corrected)
    _refresh_stale_orders(warehouse)
    return CorrectionStats(*totals)


def _diff_tables(
    stored: DataFrame, corrected: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the nonzero count delta (`surplus`) per row hash, and the changed rows' join keys."""
    normalized_columns = [
        nan_to_null(f"`{name}`") if dtype == "double" else col(f"`{name}`")
        for name, dtype in stored.dtypes
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*normalized_columns, *map(isnull, normalized_columns)]
    digest = [xxhash64(lit(name), *hash_inputs).alias(name) for name in _DIGEST_COLUMNS]
    signed_rows = union_all(
        df.select(join_key, *digest, lit(sign).alias("sign"))
        for df, sign in ((corrected, 1), (stored, -1))
    )
    count_deltas = signed_rows.groupBy(*_DIGEST_COLUMNS).agg(
        F.sum("sign").alias("surplus")
    )
    changes = materialize(count_deltas.filter(col("surplus") != 0))
    changed_rows = Sieve.of(changes.select(*_DIGEST_COLUMNS)).matching(signed_rows)
    return changes, materialize(changed_rows.select(join_key).distinct())


def _refresh_stale_orders(warehouse: Warehouse) -> None:
    inputs = load_matching_fact_inputs(warehouse)
    stale_order_ids = warehouse.read(STALE_ORDERS).select("order_id")
    orders = with_applied_updates(warehouse, inputs.orders)
    derive_anew(
        warehouse, inputs, materialize(Sieve.of(stale_order_ids).matching(orders))
    )
    warehouse.clear(STALE_ORDERS)
