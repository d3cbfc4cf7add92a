"""Compare the left and right rows of each group, tiling skewed groups to bound task size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.scratch import Materializer


def apply_to_tiles(
    rows: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    *,
    by: Sequence[str],
    spread: Column,
    cost: Column,
    limit: int,
    store: Materializer,
) -> DataFrame:
    """Apply `compare` to tiles that cover every left/right row pair in a group exactly once.

    `rows` must have a boolean `is_left` column. Each side of a group is hash-partitioned on
    `spread` into blocks with a total `cost` of about `limit`, and a tile pairs one left block with
    one right block. Most groups fit in a single tile. Grouping columns must not be null.
    """
    is_left = col("is_left")

    def count_blocks(side_filter: Column) -> Column:
        return greatest(ceil(F.sum(when(side_filter, cost)) / limit), lit(1))

    block_counts_df = rows.groupBy(*by).agg(
        count_blocks(is_left).alias("lefts"), count_blocks(~is_left).alias("rights")
    )
    # Keep only oversized groups, so the join below is almost always a small broadcast join.
    oversized_df = store(block_counts_df.filter("lefts > 1 OR rights > 1"))
    left_blocks = coalesce("lefts", lit(1))
    right_blocks = coalesce("rights", lit(1))
    salt = xxhash64(*by, spread)
    first_tile_id = pmod(salt, left_blocks) * right_blocks
    left_tile_ids = sequence(first_tile_id, first_tile_id + right_blocks - 1)
    right_tile_ids = sequence(
        pmod(salt, right_blocks), left_blocks * right_blocks - 1, right_blocks
    )
    return (
        rows.join(oversized_df, list(by), "left")
        .select(
            *rows.columns,
            explode(when(is_left, left_tile_ids).otherwise(right_tile_ids)).alias(
                "tile"
            ),
        )
        .groupBy(*by, "tile")
        .applyInArrow(lambda tile: compare(tile), schema)
    )
