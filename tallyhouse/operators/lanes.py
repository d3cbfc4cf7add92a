"""Salted left joins that split hot or null keys on either side, regardless of session config.

Adaptive query execution never splits the right side of a left join, nor by default a join whose
partitioning the next join reuses. Here a top-k sketch finds keys large enough to fill a task on
their own. Each gets several salt buckets (*lanes*): the side with more rows for that key is
distributed across them, and the other side is replicated to all of them. Every other key has a
single bucket and adds no overhead.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from tallyhouse.session import SHUFFLE_PARTITIONS
from tallyhouse.sources.literals import create_small_df

# Tables with an estimated size below this fit in one task, so hot key detection is skipped.
ONE_TASK_BYTES = 32 * 1024 * 1024
# With this many counters, the sketch's count error per key is under half a partition's rows.
_COUNTERS_PER_PARTITION = 10
_MAX_COUNTERS = 1_000_000
_HOT_KEY_SCHEMA = "_hot_key string, _lanes int, _deals_left boolean"


@dataclass(frozen=True)
class Lanes:
    """A salting plan for a null-safe join on `key`, whose data type `kind` is string or binary.

    `hot` holds the hot keys, at most about one per shuffle partition, or None if there are none.
    """

    key: str
    kind: str
    hot: DataFrame | None

    @classmethod
    def plan(
        cls,
        left: DataFrame,
        right: DataFrame | None,
        key: str,
        unseen_nulls: bool = False,
    ) -> "Lanes":
        """Build a salting plan from the hot keys on both sides.

        `left` may be a cheaper proxy for the actual left side. Set `unseen_nulls` if the proxy
        lacks that side's null keys, so that nulls are salted regardless of their count.
        """
        spark = left.sparkSession
        dtype = dict(left.dtypes)[key]
        num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
        candidates = []
        for side, is_left in ((left, True), (right, False)):
            if side is not None and _estimate_size_bytes(side) >= ONE_TASK_BYTES:
                side_hot_keys = _find_hot_keys(
                    side.select(_key_to_string(key, dtype).alias(key)), num_partitions
                )
                side_hot_keys += (
                    [(0, None, num_partitions)] if is_left and unseen_nulls else []
                )
                candidates += [(*entry, is_left) for entry in side_hot_keys]
        # If a key is hot on both sides, distribute the side with more rows and replicate the other.
        hot_keys = {
            value: (value, *salt_spec)
            for _, value, *salt_spec in sorted(candidates, key=itemgetter(0))
        }
        if not hot_keys:
            return cls(key, dtype, None)
        return cls(
            key,
            dtype,
            broadcast(create_small_df(spark, list(hot_keys.values()), _HOT_KEY_SCHEMA)),
        )

    def enter(self, left: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Salt the left side's join key. Call `leave` to remove the salt."""
        return self._assign(left, "_deals_left", salt_columns)

    def attach(
        self,
        rows: DataFrame,
        table: DataFrame,
        rollup: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Left join a rollup per non-null key. Without hot keys, it shares the join's shuffle."""
        if self.hot is None:
            aggregated = rollup(
                self._assign(table.filter(f"{self.key} IS NOT NULL"), "false", [])
            )
        else:
            aggregated = self._assign(rollup(table), "false", [])
        return self._left_join(rows, aggregated).drop("_right_key")

    def join(
        self, rows: DataFrame, right: DataFrame, salt_columns: Sequence[str]
    ) -> DataFrame:
        """Left join `right`. Unmatched replicas are dropped, as their key matches in other buckets."""
        joined = self._left_join(
            rows, self._assign(right, "NOT _deals_left", salt_columns)
        )
        return joined.filter("NOT _is_copy OR _right_key IS NOT NULL").drop(
            "_right_key"
        )

    def leave(self, rows: DataFrame) -> DataFrame:
        """Remove the salt and restore the original join key."""
        colon_pos = f"instr({self.key}, ':')"
        original_key = expr(
            f"if({colon_pos} > 0, substr(binary({self.key}), {colon_pos} + 1), NULL)"
        )
        return rows.withColumn(self.key, original_key.cast(self.kind)).drop("_is_copy")

    def _left_join(self, rows: DataFrame, right: DataFrame) -> DataFrame:
        right = right.drop("_is_copy").withColumnRenamed(self.key, "_right_key")
        return rows.join(right, expr(f"{self.key} = _right_key"), "left")

    def _assign(
        self, rows: DataFrame, distribute_condition: str, salt_columns: Sequence[str]
    ) -> DataFrame:
        # Casts between binary and string preserve the bytes.
        original_key = col(self.key).cast("string")
        if self.hot is None:
            salted_key = concat_ws(":", lit("0"), original_key)
            return rows.withColumns({self.key: salted_key, "_is_copy": lit(False)})
        num_buckets = coalesce("_lanes", lit(1))
        is_replica = expr(f"({distribute_condition}) <=> false")
        row_salt = array(pmod(F.hash(self.key, *salt_columns), num_buckets))
        all_salts = sequence(lit(0), num_buckets - 1)
        return (
            rows.join(
                self.hot,
                _key_to_string(self.key, self.kind).eqNullSafe(col("_hot_key")),
                "left",
            )
            .withColumn(
                "_lane", explode(when(is_replica, all_salts).otherwise(row_salt))
            )
            .withColumns(
                {
                    self.key: concat_ws(":", "_lane", original_key),
                    "_is_copy": is_replica,
                }
            )
            .drop("_lane", *self.hot.columns)
        )


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Check whether any key in `rows` is skewed enough to need salting."""
    return Lanes.plan(rows, None, key).hot is not None


def _key_to_string(key: str, kind: str) -> Column:
    """Return the key as a string that the sketch can count, hex-encoding binary keys."""
    return F.hex(key) if kind == "binary" else col(key)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of the source tables of `rows` from plan statistics, without a scan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _find_hot_keys(
    keys: DataFrame, num_partitions: int
) -> list[tuple[int, str | None, int]]:
    """Return (row count, key, bucket count) for each key larger than an average partition."""
    (key,) = keys.columns
    num_counters = min(
        max(_COUNTERS_PER_PARTITION * num_partitions, 1000), _MAX_COUNTERS
    )
    top_keys = call_function(
        "approx_top_k", key, lit(min(num_partitions, num_counters)), lit(num_counters)
    )
    total_rows, null_count, counts = keys.agg(
        count("*"), count_if(isnull(key)), top_keys
    ).first()
    counts = dict(counts) | {None: null_count}
    return [
        (row_count, value, math.ceil(2 * num_partitions * row_count / total_rows))
        for value, row_count in counts.items()
        if row_count * num_partitions > total_rows
    ]
