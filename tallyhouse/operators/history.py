"""Build each order's status history (SCD Type 2) from the update feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.ordered import (
    GROUP_COLUMN,
    SLICE_COLUMN,
    get_boundary_rows,
    with_range_slices,
    join_slice_corrections,
)
from tallyhouse.operators.rollups import update_version

_UPDATE_ORDER = ["changed_at", "update_id"]


def build_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per interval during which an order's status was unchanged.

    An order with many updates is split across range slices. Each slice is corrected using the
    preceding status, the number of preceding versions and the time of the next change after it.
    """
    changes = updates.filter(isnotnull("order_id"))
    changes = changes.select(
        "order_id", *_UPDATE_ORDER, struct("order_status").alias("state")
    )
    sliced = with_range_slices(changes.distinct(), ["order_id"], _UPDATE_ORDER)

    slice_window = Window.partitionBy("order_id", SLICE_COLUMN).orderBy(_UPDATE_ORDER)
    # The status is nullable, so it is wrapped in a struct: a null struct means no previous row.
    previous_state = lag("state").over(slice_window)
    context = _get_slice_context(
        get_boundary_rows(sliced).withColumn("previous", previous_state)
    )
    transitions = (
        join_slice_corrections(sliced, context)
        .withColumn("previous", coalesce(previous_state, "state_before"))
        .filter(~col("state").eqNullSafe(col("previous")))
    )
    version = row_number().over(slice_window) + zeroifnull("versions_before")
    valid_to = coalesce(lead("changed_at").over(slice_window), "change_after")
    return transitions.select(
        "order_id",
        version.cast("int").alias("version"),
        "state.order_status",
        col("changed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def _get_slice_context(boundary_rows: DataFrame) -> DataFrame:
    """Return the prior state, prior version count and next change time per order and slice."""
    is_inner_change = col("state") != col("previous")
    slice_stats = boundary_rows.groupBy(GROUP_COLUMN, SLICE_COLUMN).agg(
        min_by("state", update_version()).alias("first_state"),
        max_by("state", update_version()).alias("last_state"),
        F.min("changed_at").alias("first_at"),
        count_if(is_inner_change).alias("inner_changes"),
        F.min(when(is_inner_change, col("changed_at"))).alias("first_inner_change"),
    )
    group_window = Window.partitionBy(GROUP_COLUMN).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc(SLICE_COLUMN))
    starts_with_change = ~col("first_state").eqNullSafe(col("state_before"))
    version_count = col("inner_changes") + starts_with_change.cast("int")
    first_change = coalesce(
        when(starts_with_change, col("first_at")), "first_inner_change"
    )
    return slice_stats.withColumn(
        "state_before", lag("last_state").over(group_window)
    ).select(
        GROUP_COLUMN,
        SLICE_COLUMN,
        "state_before",
        F.sum(version_count).over(preceding_window).alias("versions_before"),
        F.min(first_change).over(following_window).alias("change_after"),
    )
