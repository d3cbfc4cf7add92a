"""Expressions for monetary amounts and rounding.

Row-level amounts are doubles rounded half to even. Totals and means are computed in integer
cents, so they don't depend on partitioning or summation order.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    lit,
    log1p,
    nanvl,
    rint,
    try_divide,
    when,
)

# Fits any bigint, and dividing two values of this type gives a scale of 18.
_INTEGER_DECIMAL_TYPE = "decimal(20, 0)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so it would pass `> 0`."""
    return nanvl(value, lit(None).cast("double"))


def round_half_even(value: Column, digits: int) -> Column:
    """Round the scaled double half to even: at two digits, 0.125 is 0.12 and 1.015 is 1.01."""
    return rint(value * 10**digits) / 10**digits


def to_usd(amount: Column | str, rate: Column | float) -> Column:
    """Convert an amount to USD at `rate`, rounded to the nearest cent."""
    return round_half_even(as_column(amount) * rate, 2)


def to_cents(amount: Column | str) -> Column:
    """Round an amount to integer cents; return null if the result doesn't fit in a bigint."""
    return rint(as_column(amount) * 100).try_cast("bigint")


def sum_cents(amount: Column | str) -> Column:
    """Sum amounts in integer cents, rounding each to the nearest cent first."""
    return F.sum(to_cents(amount))


def sum_money(amount: Column | str) -> Column:
    """Sum amounts without rounding. Cents sum exactly; only sub-cent remainders use doubles."""
    cents = coalesce(to_cents(amount), lit(0))
    return F.sum(cents) / 100 + F.sum(as_column(amount) - cents / 100)


def sum_to_cent(amount: Column | str) -> Column:
    """Sum amounts, then round the total to the nearest cent."""
    return F.round(sum_money(amount), 2)


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers as decimals; return null if the denominator is 0."""
    return try_divide(
        numerator.cast(_INTEGER_DECIMAL_TYPE), denominator.cast(_INTEGER_DECIMAL_TYPE)
    )


def rounded_mean(value: Column | str, digits: int) -> Column:
    """Compute the exact mean of two-decimal values, rounded half away from zero."""
    mean = exact_ratio(sum_cents(value), count(to_cents(value)) * 100)
    return F.round(mean, digits).cast("double")


def percentage(part: Column, total: Column, halves_to_even: bool = False) -> Column:
    """Return `part` as a percentage of `total`, to one decimal (default: half away from zero)."""
    round_fn = bround if halves_to_even else F.round
    return (round_fn(exact_ratio(part, total), 3) * 100).cast("double")


def true_fraction(condition: Column | str) -> Column:
    """Compute the fraction of rows where `condition` is true, ignoring nulls."""
    return avg(as_column(condition).cast("int"))


def safe_log1p(value: Column | str) -> Column:
    """Return log(1 + value) for a finite, non-negative size or duration, otherwise null."""
    value = as_column(value)
    return when((value >= 0) & (value < math.inf), log1p(value))
