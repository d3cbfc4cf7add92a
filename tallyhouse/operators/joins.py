"""Equi-joins structured so that adaptive query execution (AQE) can split a hot key.

Spark splits a skewed join only when both sides read directly from a shuffle, and in a left join
it splits only the left side. Neither join here uses a hint: Spark broadcasts a side that it finds
small enough, and shuffles otherwise.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    expr,
    octet_length,
    zeroifnull,
)

from tallyhouse.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Per-entry overhead of a broadcast hash table, excluding the key itself.
_ENTRY_BYTES = 64
# Maximum number of 64-bit words in a `Sieve` Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 2**19


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on `key` using null-safe equality. The result keeps the left side's key."""
    right = right.withColumnRenamed(key, "_right_key")
    return left.join(right, col(key).eqNullSafe(col("_right_key")), how).drop(
        "_right_key"
    )


def attach(
    rows: DataFrame, per_key: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join a per-key aggregate to rows whose join key may be skewed.

    A plain join would reuse the aggregate's partitioning, which pins every key to one task.
    Joining on the key's hash as well forces a shuffle on both sides that AQE can split.
    Consecutive calls on the same key share that shuffle.
    """
    right_key = [f"_their_{name}" for name in key]
    conditions = [f"xxhash64({', '.join(key)}) = xxhash64({', '.join(right_key)})"]
    conditions += [
        f"{left} = {right}" for left, right in zip(key, right_key, strict=True)
    ]
    per_key = per_key.withColumnsRenamed(dict(zip(key, right_key, strict=True)))
    return rows.join(per_key, expr(" AND ".join(conditions)), how).drop(*right_key)


def fits_broadcast(keys: DataFrame) -> bool:
    """Check whether materialized keys fit within `BROADCAST_LIMIT_BYTES`.

    Spark has no size statistics for a checkpoint. Without a hint, it shuffles the large side of a
    join before detecting that the other side is small.
    """
    entry_bytes = octet_length(concat_ws("", *keys.columns)) + _ENTRY_BYTES
    return keys.agg(zeroifnull(F.sum(entry_bytes))).first()[0] <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized keys if they pass `fits_broadcast`."""
    return broadcast(keys) if fits_broadcast(keys) else keys


@dataclass(frozen=True)
class Sieve:
    """A null-safe key membership filter that discards non-matching rows before a shuffle.

    Keys small enough to broadcast are looked up directly. Otherwise the `words` of a Bloom filter
    are broadcast, which can produce false positives.
    """

    keys: DataFrame
    words: DataFrame | None

    @classmethod
    def of(cls, keys: DataFrame, can_broadcast: bool | None = None) -> "Sieve":
        """Build a filter from materialized keys. Column names and types must match the target's."""
        if fits_broadcast(keys) if can_broadcast is None else can_broadcast:
            return cls(broadcast(keys), None)
        word_index, mask = _bloom_word_and_mask(keys.columns)
        words = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        return cls(keys, broadcast(materialize(words)))

    def sift(self, rows: DataFrame, how: str = "semi") -> DataFrame:
        """Return rows that may match a key, or the rest with 'anti', without a shuffle."""
        if self.words is None:
            return self.compare(rows, how)
        word_index, mask = _bloom_word_and_mask(self.keys.columns)
        might_contain = [
            word_index == col("_word"),
            mask.bitwiseAND(col("_bits")) == mask,
        ]
        return rows.join(self.words, might_contain, how)

    def compare(self, rows: DataFrame, how: str) -> DataFrame:
        """Apply an exact 'semi' or 'anti' join. This shuffles `rows` if the key set is large."""
        key_columns = self.keys.columns
        conditions = [
            col(name).eqNullSafe(col(f"_sought_{name}")) for name in key_columns
        ]
        return rows.join(
            self.keys.toDF(*(f"_sought_{name}" for name in key_columns)),
            conditions,
            how,
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, with no false positives."""
        candidates = self.sift(rows)
        return candidates if self.words is None else self.compare(candidates, "semi")


def _bloom_word_and_mask(key: list[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    hash_sql = f"xxhash64({', '.join(key)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    return expr(f"pmod({hash_sql}, {SIEVE_WORDS})"), expr(" | ".join(bits))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
