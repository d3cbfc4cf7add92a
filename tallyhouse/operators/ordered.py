"""Running totals and as-of joins for groups of any size.

A window function processes a whole group in one task. Here rows are instead range-partitioned
into slices of similar size, a window runs within each slice, and the few groups that cross a slice
boundary are corrected using per-slice totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.scratch import materialize

GROUP_COLUMN = "_group"
SLICE_COLUMN = "_slice"


def with_range_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition `df` and add `GROUP_COLUMN` (a struct of `by`) and `SLICE_COLUMN`.

    The slice id increases with the sort order, and rows that tie on `by` and `order_by` share a
    slice. Boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    group_key = struct(*by) if by else lit(0)
    sliced = df.repartitionByRange(*by, *order_by)
    return materialize(
        sliced.withColumn(SLICE_COLUMN, spark_partition_id())
    ).withColumn(GROUP_COLUMN, group_key)


def get_boundary_rows(sliced: DataFrame) -> DataFrame:
    """Return the rows of groups that may span slices: those that come first in any slice."""
    first_groups = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(F.min(GROUP_COLUMN).alias(GROUP_COLUMN))
        .select(GROUP_COLUMN)
    )
    # One row per slice, so the broadcast is bounded by the number of shuffle partitions.
    return sliced.join(broadcast(first_groups), GROUP_COLUMN, "semi")


def join_slice_corrections(sliced: DataFrame, corrections: DataFrame) -> DataFrame:
    """Left join the corrections computed per group and slice from `get_boundary_rows`."""
    # At most two rows per slice: one for its first group and one for its last.
    return sliced.join(broadcast(corrections), [GROUP_COLUMN, SLICE_COLUMN], "left")


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `running_<column>`, which includes the current row, and the group's `total_<column>`.

    `columns` must not contain nulls, and `order_by` must be unique within a group.
    """
    return _with_running_aggregates(
        df,
        by,
        order_by,
        columns,
        F.sum,
        lambda value, offset: value + zeroifnull(offset),
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    by: Sequence[str] = (),
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before its timestamp.

    `forward` matches the earliest right row at or after it instead, and `strict` excludes exact
    matches. Ties between right rows are broken by their remaining columns, in order: a backward
    join takes the greatest and a forward join the smallest. Unmatched left rows get nulls.
    Timestamps must not be null.
    """
    value_columns = [name for name in right.columns if name not in (*by, right_time)]
    left_events = left.withColumns({"_time": col(left_time), "_is_left": lit(True)})
    right_events = right.select(
        *by,
        col(right_time).alias("_time"),
        lit(False).alias("_is_left"),
        struct(right_time, *value_columns).alias("match"),
    )
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    order_by = [
        desc("_time") if forward else asc("_time"),
        desc("_is_left") if strict else asc("_is_left"),
        # Allows distinct rows with the same timestamp to spread across several slices.
        xxhash64(*timeline.columns),
    ]
    aggregate, combine = (F.min, least) if forward else (F.max, greatest)
    matched = _with_running_aggregates(
        timeline, by, order_by, ["match"], aggregate, combine
    )
    return matched.filter("_is_left").select(*left.columns, "running_match.*")


def _with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running and total aggregates for each group.

    `combine` merges a slice's running value with the preceding slices' aggregate, which may be null.
    """
    sliced = with_range_slices(df, by, order_by)
    group_window = Window.partitionBy(GROUP_COLUMN)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_rows = get_boundary_rows(sliced) if by else sliced
    corrections = (
        boundary_rows.groupBy(GROUP_COLUMN, SLICE_COLUMN)
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(
            GROUP_COLUMN,
            SLICE_COLUMN,
            *(
                aggregate(name).over(preceding_window).alias(f"_before_{name}")
                for name in columns
            ),
            *(
                aggregate(name).over(group_window).alias(f"_all_{name}")
                for name in columns
            ),
        )
    )

    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = []
    for name in columns:
        running = combine(aggregate(name).over(running_window), col(f"_before_{name}"))
        total = coalesce(f"_all_{name}", aggregate(name).over(slice_window))
        result_columns += [
            running.alias(f"running_{name}"),
            total.alias(f"total_{name}"),
        ]
    return join_slice_corrections(sliced, corrections).select(
        *df.columns, *result_columns
    )
