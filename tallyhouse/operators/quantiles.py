"""Exact medians and percentiles that never collect a group's values in one task.

`compute_cumulative_counts` reduces rows to a histogram with cumulative counts. The other functions
are aggregate expressions over that histogram, for use with `groupBy(*by)`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse.operators.ordered import with_running_sums


def compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Return each group's distinct non-null values of `column` with cumulative row counts."""
    histogram = (
        df.filter(isnotnull(column)).groupBy(*by, col(column).alias("value")).count()
    )
    return with_running_sums(histogram, by, ["value"], ["count"])


def value_count() -> Column:
    """Return the number of values, including duplicates."""
    return F.sum("count")


def mean() -> Column:
    """Return the mean value."""
    return F.sum(col("value") * col("count")) / value_count()


def percentile(percent: int) -> Column:
    """Return the smallest value whose cumulative percentage is at least `percent` (nearest rank)."""
    reaches_rank = col("running_count") * 100 >= col("total_count") * percent
    return F.min(when(reaches_rank, col("value")))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    exceeds_midpoint = col("running_count") * 2 > col("total_count")
    return (percentile(50) + F.min(when(exceeds_midpoint, col("value")))) / 2
