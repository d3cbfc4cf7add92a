"""Helpers for building document keys and joining operator results back to the input rows."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
    xxhash64,
)

# Most operators define a word as a maximal run of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced, as Unicode functions require."""
    return make_valid_utf8(text_or_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build a non-null join `key` that distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def key_type(rows: DataFrame) -> str:
    """Return the DDL type of the `key` column, for use in UDF output schemas."""
    return rows.schema["key"].dataType.simpleString()


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a `row` struct alongside `columns` to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct back into top-level columns, adding or replacing `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` for each element `func` iterates over."""
    return transform(array(value), lambda x: func(x))[0]
