"""Split a stored feed into consecutive batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx


def split_into_ordered_batches(
    df: DataFrame, sort_key: Column, count: int
) -> list[DataFrame]:
    """Split `df` into `count` similarly sized batches by ascending `sort_key`.

    `sort_key` must not be null. Every row is in exactly one batch, and rows with equal keys share
    a batch.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    if count == 1:
        return [df]
    fractions = [step / count for step in range(1, count)]
    quantiles = percentile_approx(sort_key, fractions).cast("array<string>")
    key_type = df.select(sort_key).schema[0].dataType
    bounds = [lit(bound).cast(key_type) for bound in df.agg(quantiles).first()[0] or []]
    after_start = [lit(True), *(sort_key > bound for bound in bounds)]
    up_to_end = [*(sort_key <= bound for bound in bounds), lit(True)]
    return [
        df.filter(lower & upper)
        for lower, upper in zip(after_start, up_to_end, strict=True)
    ]
