"""Small synthetic corpora and pure-Python reference implementations of several operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.literals import create_small_df
from tests.support import data_dir

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "node",
    "size",
    "kept",
    "spans",
    "dropped",
    "label",
    "a.b",
)


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    docs = create_small_df(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS}).repartition(
        3
    )


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def words(num_words: int, seed: object) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def make_text(num_words: int, seed: object) -> str:
    """Generate one line of space-separated random words."""
    return " ".join(words(num_words, seed))


def shingles(tokens: Sequence, size: int = 5) -> set[tuple]:
    """Return all shingles of `size` tokens, or a single shingle for shorter non-empty input."""
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + size]) for start in starts}


def min_reachable_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum id in each node's connected component. Edges are index pairs into `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that the extra columns added by `make_documents_df` are unchanged in every row."""
    quoted_columns = [f"`{name}`" for name in CLASHING_COLUMNS]
    assert {tuple(row) for row in df.select(quoted_columns).collect()} == {
        CLASHING_COLUMNS
    }
