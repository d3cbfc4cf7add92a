"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers give a standard error of 0.8% and use 16 kB.
SKETCH_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type, including empty strings, into a HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)
