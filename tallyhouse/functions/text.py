"""String expressions for labels, whitespace, missing-value markers and number parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    expr,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    translate,
    upper,
    when,
)

# Strings that represent null in CSV exports.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_DECIMAL_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def strip(text: Column) -> Column:
    """Remove Unicode whitespace from both ends; Spark's `trim` removes only plain spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def to_title_case(name: Column | str) -> Column:
    """Replace underscores with spaces and capitalise each run of letters: 'a-b_2x' -> 'A-B 2X'."""
    runs = regexp_extract_all(translate(name, "_", " "), lit(r"\p{L}++|\P{L}++"), 0)
    return array_join(transform(runs, _capitalise_letters), "")


def _capitalise_letters(run: Column) -> Column:
    capitalised = concat(upper(left(run, lit(1))), lower(substr(run, lit(2))))
    return when(run.rlike(r"\A\p{L}"), capitalised).otherwise(run)


def marker_to_null(text: Column) -> Column:
    """Replace exact matches of `MISSING_MARKERS` with null, leaving other values unchanged."""
    return when(~array_contains(expr(f"array{MISSING_MARKERS}"), text), text)


def parse_decimal(text: Column) -> Column:
    """Parse a number with optional sign and exponent; return null for '0,19', 'inf' or '5d'."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
