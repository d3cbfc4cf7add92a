"""Expressions for timezone-naive timestamps. None depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    floor,
    format_string,
    lit,
    make_dt_interval,
    month,
    to_date,
    when,
    year,
)

from tallyhouse.functions.numbers import as_column

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp strictly in `TIME_FORMAT`; return null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` precedes `start`."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed 24-hour days, floored, so minus two hours gives -1."""
    return floor(days_between(start, end)).cast("int")


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return make_dt_interval(hours=lit(count))


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return hours(24 * count)


def is_before(timestamp: Column | str, day: date) -> Column:
    """Return whether `timestamp` is before the start of `day`."""
    return as_column(timestamp) < lit(day.isoformat()).cast("timestamp_ntz")


def is_on_time(delivered: Column | str, estimated: Column | str) -> Column:
    """Return whether delivery was at or before the estimate; false if either is null."""
    return coalesce(as_column(delivered) <= as_column(estimated), lit(False))


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as a year-month string, such as '2018-09'."""
    return date_format(to_date(timestamp), "yyyy-MM")


def month_name(timestamp: Column | str) -> Column:
    """Format a timestamp as a month label, such as 'Sep 2018'."""
    return date_format(to_date(timestamp), "MMM yyyy")


def month_key(timestamp: Column | str) -> Column:
    """Return the monthly partition key, such as 201809, or 0 for a null timestamp."""
    return coalesce(year(timestamp) * 100 + month(timestamp), lit(0))


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_index_to_year_month(index: Column | str) -> Column:
    """Convert a `month_index` to a `year_month` string."""
    index = as_column(index)
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)
