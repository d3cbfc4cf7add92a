"""Parse CSV text stored in a column.

Spark's CSV source applies one header to every file it reads and can't distinguish records with
too many fields from those with too few. Use these expressions for files that need per-file
headers and field count checks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,'


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether the line ends inside a quoted field. Only a leading quote opens a field."""
    text = concat(lit('"'), line) if starts_inside else line
    has_unclosed_quote = text.rlike(
        rf'\A\uFEFF?+(?:{_CLOSED_FIELD})*+"{_QUOTED_TEXT}\z'
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_inside)


def split_records(content: Column) -> Column:
    """Split file content into records, dropping the BOM, line endings and blank lines."""
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    unescaped = replace(stripped, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def field_values(record: Column) -> Column:
    """Parse a record into an array of unquoted field values."""
    unquoted = transform(split_fields(record), unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))
