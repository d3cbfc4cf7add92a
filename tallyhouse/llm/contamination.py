"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item inside a long document has almost no Jaccard similarity with it, so one sketch size
does not work for all pairs (Zhu et al., "LSH Ensemble", VLDB 2016). Items and documents are
therefore partitioned by shingle set size. For each pair of partitions, the containment threshold
and the size bounds determine the size of the bottom-k MinHash sketch on each side. Sketches that
share a hash form a candidate pair, which is verified against the full shingle sets.

The benchmark is broadcast in blocks of bounded size, so document text is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    split,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    HashIndex,
    run_start_mask,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_text_blocks,
)
from tallyhouse.llm.rows import (
    NON_WHITESPACE_PATTERN,
    document_key,
    key_type,
    pack_rows,
    unpack_rows,
    valid_utf8_text,
)
from tallyhouse.llm.shingles import split_normalised_words, shingle_sets
from tallyhouse.operators.joins import attach, union_all
from tallyhouse.scratch import materialize, scratch_tables

# Bytes of benchmark text to index and broadcast at once. Each block requires a full corpus scan.
BENCHMARK_BLOCK_BYTES = 16 * 1024 * 1024
_ITEM_OVERHEAD_BYTES = 32


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and the maximum `containment` per row of `docs`.

    `benchmark` has an integer `item_id` and a `text`. An item has leaked into a document that
    contains at least `threshold` of its shingles, anywhere and in any order. Words are lower-cased
    runs of letters and digits. There are no false positives, and a leak exactly at the threshold
    is missed with probability at most `miss_rate`.

    Items with a null id or fewer words than a shingle are ignored. Null and empty documents are
    uncontaminated, with no items and a containment of 0. Duplicate rows get the same result.
    """
    leaks = _find_leak_matches(docs, benchmark, threshold, shingle_words, miss_rate)
    return attach(docs.select(document_key()), leaks, "key").select(
        "key.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Return the rows of `docs` that `find_leaks` does not flag, preserving all columns."""
    leaks = _find_leak_matches(docs, benchmark, threshold, shingle_words, miss_rate)
    return unpack_rows(pack_rows(docs, document_key()).join(leaks, "key", "anti"))


def with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus a row with the same id for each line of at least `min_words` words.

    This also detects items whose other lines were removed by a line filter. The default is the
    overlap that counts as a leak in Brown et al., "Language Models are Few-Shot Learners".
    Null and empty items pass through unchanged.
    """
    items = benchmark.select("item_id", valid_utf8_text().alias("text"))
    lines = items.select("item_id", explode(split("text", "\n")).alias("text"))
    return items.union(
        lines.filter(regexp_count("text", lit(NON_WHITESPACE_PATTERN)) >= min_words)
    )


def _find_leak_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float, size: int, miss_rate: float
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    spark = docs.sparkSession
    texts = docs.select(document_key(), valid_utf8_text().alias("text"))
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    )
    with scratch_tables(spark) as store:
        items = store(items.dropna().distinct())
        total_bytes = zeroifnull(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES))
        num_blocks = items.agg(total_bytes).first()[0] // BENCHMARK_BLOCK_BYTES + 1
        block_matches = []
        for block_id in range(num_blocks):
            block_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            )
            index = ContainmentIndex(block_items.toArrow(), threshold, size, miss_rate)
            schema = f"key {key_type(texts)}, item_id long, containment double"
            block_matches.append(
                store(texts.mapInArrow(partial(_search, index=index), schema))
            )
        return materialize(
            union_all(block_matches)
            .groupBy("key")
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                F.max("containment").alias("containment"),
            )
        )


def _search(
    batches: Iterable[pa.RecordBatch], index: "ContainmentIndex"
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        for rows, item_ids, containments in index.search(block["text"]):
            columns = {"item_id": item_ids, "containment": containments}
            yield pa.record_batch({"key": block["key"].take(rows), **columns})


def _partition_bounds(sizes: np.ndarray) -> np.ndarray:
    """Round each size up to a power of two, the upper bound of its partition."""
    return 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)


class _ItemPartition:
    """Inverted index from MinHash value to items, for items of similar size."""

    def __init__(self, min_hashes: np.ndarray, items: np.ndarray, sketch_share: float):
        self.sketch_share = sketch_share
        self._index = HashIndex(min_hashes)
        self._items = items[np.argsort(min_hashes)]
        self._offsets = counts_to_offsets(np.unique(min_hashes, return_counts=True)[1])

    def collisions(self, min_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return positions in `min_hashes` paired with the items whose sketch has that hash."""
        positions, hash_indices = self._index.find(min_hashes)
        counts = self._offsets[hash_indices + 1] - self._offsets[hash_indices]
        return (
            np.repeat(positions, counts),
            self._items[concat_ranges(self._offsets[hash_indices], counts)],
        )


class ContainmentIndex:
    """Containment search index over one block of benchmark items."""

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, miss_rate: float
    ):
        words = split_normalised_words(items["text"].combine_chunks())
        self._shingle_words = shingle_words
        self._ids = items["item_id"].to_numpy()
        self._shingles, self._offsets = shingle_sets(words, shingle_words)
        self._sizes = np.diff(self._offsets)
        min_ratio = Fraction(threshold).limit_denominator(10**6)
        self._needed = -(-self._sizes * min_ratio.numerator // min_ratio.denominator)

        eligible_items = np.flatnonzero(np.diff(words.offsets) >= shingle_words)
        bounds = _partition_bounds(self._sizes[eligible_items])
        self._partitions = []
        for bound in np.unique(bounds).tolist():
            members = eligible_items[bounds == bound]
            # Keep more hashes than a match can be missing, so the smallest shared one is included.
            counts = np.minimum(
                bound - math.ceil(min_ratio * bound) + 1, self._sizes[members]
            )
            min_hashes = self._shingles[concat_ranges(self._offsets[members], counts)]
            # A document's sketch misses that hash only if it misses every shared shingle.
            sketch_share = 1 - miss_rate ** (1 / self._needed[members].min())
            self._partitions.append(
                _ItemPartition(min_hashes, np.repeat(members, counts), sketch_share)
            )

    def search(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of verified matches as (text positions, item ids, containment scores)."""
        shingles, offsets = shingle_sets(
            split_normalised_words(texts), self._shingle_words
        )
        sizes = np.diff(offsets)
        for partition in self._partitions:
            sketch_sizes = np.ceil(
                partition.sketch_share * _partition_bounds(sizes)
            ).astype(np.int64)
            counts = np.minimum(sketch_sizes, sizes)
            positions, items = partition.collisions(
                shingles[concat_ranges(offsets[:-1], counts)]
            )
            rows = np.searchsorted(counts_to_offsets(counts), positions, "right") - 1
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(rows)), len(rows)]
            ):
                row = rows[start]
                doc_shingles = shingles[offsets[row] : offsets[row + 1]]
                matches, containments = self._verify(
                    doc_shingles, np.unique(items[start:end])
                )
                yield np.full(len(matches), row), self._ids[matches], containments

    def _verify(
        self, doc_shingles: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[items]
        item_shingles = self._shingles[concat_ranges(self._offsets[items], sizes)]
        in_doc = (
            doc_shingles[
                np.minimum(
                    np.searchsorted(doc_shingles, item_shingles), len(doc_shingles) - 1
                )
            ]
            == item_shingles
        )
        overlap = np.bincount(
            offsets_to_segment_ids(counts_to_offsets(sizes))[in_doc],
            minlength=len(items),
        )
        is_match = overlap >= self._needed[items]
        return items[is_match], (overlap / sizes)[is_match]
