"""Row filters that support predicate pushdown to the Parquet scan."""

from pyspark.sql import DataFrame


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, Spark can push this down."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
