"""Gap filling for calendar time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from tallyhouse.scratch import materialize

_PERIODS_PER_CHUNK = 1000


def fill_gaps(totals: DataFrame, by: str, period: str) -> DataFrame:
    """Fill in each group's missing periods between the global minimum and maximum period.

    `totals` has one row per group and period (a date or a month index). Missing totals become 0.
    """
    totals = materialize(totals)
    min_period, max_period = (
        totals.select(aggregate(period)).scalar() for aggregate in (F.min, F.max)
    )
    groups = (
        totals.select(by)
        .distinct()
        .withColumns({"first": min_period, "last": max_period})
    )
    # Generate periods in chunks so that an outlier date centuries away can't create a huge array.
    max_offset = (col("last") - col("first")).cast("int")
    chunk_starts = sequence(lit(0), max_offset, lit(_PERIODS_PER_CHUNK))
    offsets = sequence(
        "start", least(col("start") + _PERIODS_PER_CHUNK - 1, max_offset)
    )
    date_spine = (
        groups.withColumn("start", explode(chunk_starts))
        .withColumn("step", explode(offsets))
        .select(by, (col("first") + col("step")).alias(period))
    )
    return date_spine.join(totals, [by, period], "left").fillna(0)
