"""Tests that IDs packed for the fact table's shuffles round-trip unchanged."""

import pytest
from pyspark.sql.functions import col
from tallyhouse.functions.ids import pack_id, unpack_id
from tallyhouse.operators import lanes
from tallyhouse.sources.literals import create_small_df
from tallyhouse.sources.warehouse import Warehouse
from tests.support import collect_tuples

# Synthetic edge-case IDs. '6162' is the hex encoding of 'ab', and '3a' of a colon.
IDS = [
    *[
        "0f" * 16,
        "0F" * 16,
        "ff3a80" * 5,
        "3a",
        ":",
        "0:",
        "ab",
        "6162",
        "abc",
        "0abc",
        "ab\n",
    ],
    *[
        "xy",
        "7879",
        "787901",
        "00",
        "01",
        "\0",
        "\1",
        "São 🐌",
        "١٢",
        " ab ",
        "e" * 20_000,
        "",
        None,
    ],
]


def test_packed_ids_round_trip_without_collisions(spark):
    ids_df = create_small_df(spark, [(raw_id,) for raw_id in IDS], "id string")
    rows = collect_tuples(
        ids_df.select("id", pack_id("id"), unpack_id(pack_id(col("id"))))
    )
    assert [unpacked for _, _, unpacked in rows] == IDS
    packed_by_id = {raw_id: packed and bytes(packed) for raw_id, packed, _ in rows}
    assert len(set(packed_by_id.values())) == len(IDS)
    assert len(packed_by_id["0f" * 16]) == 17 and packed_by_id[None] is None
