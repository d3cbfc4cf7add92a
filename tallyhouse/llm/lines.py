"""Incremental, reversible line deduplication across documents.

A `LineIndex` keeps an exact count of the documents that contain each line. Sharded cuckoo filters
track the shared lines at a few bytes each, so only lines that pass a filter are joined to the
counts. The counts determine when a line is added to or removed from a filter, which is what makes
deleting from a cuckoo filter safe. Texts are never modified in place: after documents are deleted
from the index, `deduplicate` keeps their lines in the next document that contains them.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from tallyhouse.llm.rows import (
    document_key,
    evaluate_once,
    key_type,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.tiles import apply_to_tiles
from tallyhouse.scratch import Materializer, materialize, scratch_tables
from tallyhouse.session import SHUFFLE_PARTITIONS
from tallyhouse.sources.literals import create_small_df

# A line is identified by the two halves of its key's 128-bit BLAKE2 digest. The first selects the
# shard and the second is inserted into that shard's filter.
_LINE_HASH_COLUMNS = ["high", "low"]
_FILTER_SCHEMA = "shard long, table binary, stash binary"
_TABLES = ("holders", "counts", "filters")

KEYS_PER_SHARD = 250_000
PROBES_PER_TASK = 1_000_000
# Filters start at most half full and are rebuilt from the counts above this load factor.
MAX_LOAD = 0.85


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of which documents contain which lines. Updates return a new index.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lower-cased; keys shorter than `min_chars` code points are ignored. Rows with the same id count
    as one document, so inserts are idempotent. Rows with a null id are not indexed.
    """

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    buckets: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = 10) -> "LineIndex":
        """Build an index from `docs`."""
        holders = materialize(
            _distinct_line_documents(_extract_line_hashes(docs, min_chars))
        )
        return cls._from_counts(
            holders,
            materialize(_count_line_references(holders)),
            min_chars,
            materialize,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load the index that `save` wrote to `folder`."""
        layout = spark.read.parquet(f"{folder}/layout").first().asDict()
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES), **layout
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. A partially written index fails to load."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        layout = [(self.shards, self.buckets, self.min_chars)]
        schema = "shards int, buckets int, min_chars int"
        create_small_df(self.counts.sparkSession, layout, schema).write.parquet(
            f"{folder}/layout"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index that also includes the lines of `docs`."""
        incoming = _distinct_line_documents(_extract_line_hashes(docs, self.min_chars))
        added = materialize(
            incoming.join(self._held_by(docs), [*_LINE_HASH_COLUMNS, "doc_id"], "anti")
        )
        return self._recounted(materialize(self.holders.unionByName(added)), added)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return a new index without the documents that have these `doc_id` values."""
        remaining = self.holders.join(doc_ids.select("doc_id"), "doc_id", "anti")
        return self._recounted(materialize(remaining), self._held_by(doc_ids))

    def deduplicate(self, docs: DataFrame, counted: bool = False) -> DataFrame:
        """Return every row of `docs`, removing shared lines that are owned by another document.

        A line's owner is the document with the smallest id that contains it, and keeps all its
        occurrences. Texts with no lines to remove, including nulls, are unchanged. `counted` adds
        the columns `n_lines`, which is 1 for a null or empty text, and `n_dropped`.
        """
        with scratch_tables(docs.sparkSession) as store:
            lines_to_drop = self._drops(
                store(_extract_line_hashes(docs, self.min_chars)), store
            )
        return _remove_lines(docs, lines_to_drop, counted)

    @classmethod
    def _from_counts(
        cls, holders: DataFrame, counts: DataFrame, min_chars: int, store: Materializer
    ) -> "LineIndex":
        spark = counts.sparkSession
        shared_lines = counts.filter("references > 1")
        num_keys = shared_lines.count()
        shards = max(
            int(spark.conf.get(SHUFFLE_PARTITIONS)), num_keys // KEYS_PER_SHARD
        )
        buckets = 2 ** max(
            (2 * num_keys // (shards * SLOTS_PER_BUCKET)).bit_length(), 4
        )
        empty_filters = create_small_df(spark, [], _FILTER_SCHEMA)
        index = cls(holders, counts, empty_filters, shards, buckets, min_chars)
        return index._with_filter_changes(
            shared_lines.withColumn("is_shared", lit(True)), store
        )

    def _held_by(self, doc_ids: DataFrame) -> DataFrame:
        return self.holders.join(doc_ids.select("doc_id"), "doc_id", "semi")

    def _recounted(self, holders: DataFrame, changed: DataFrame) -> "LineIndex":
        """Return the index for `holders`, which may differ from this one only in `changed` lines."""
        with scratch_tables(holders.sparkSession) as store:
            changed_hashes = store(changed.select(*_LINE_HASH_COLUMNS).distinct())
            old_counts = self.counts.join(changed_hashes, _LINE_HASH_COLUMNS, "semi")
            new_counts = store(
                _count_line_references(
                    holders.join(changed_hashes, _LINE_HASH_COLUMNS, "semi")
                )
            )
            counts = materialize(
                self.counts.join(
                    changed_hashes, _LINE_HASH_COLUMNS, "anti"
                ).unionByName(new_counts)
            )
            capacity = MAX_LOAD * self.shards * self.buckets * SLOTS_PER_BUCKET
            if counts.filter("references > 1").count() > capacity:
                return self._from_counts(holders, counts, self.min_chars, materialize)

            old_shared = old_counts.filter("references > 1").select(
                *_LINE_HASH_COLUMNS, lit(False).alias("was")
            )
            new_shared = new_counts.filter("references > 1").select(
                *_LINE_HASH_COLUMNS, lit(True).alias("now")
            )
            changes = (
                old_shared.join(new_shared, _LINE_HASH_COLUMNS, "full")
                .filter("was IS NULL OR now IS NULL")
                .withColumn("is_shared", coalesce("now", "was"))
            )
            index = replace(self, holders=holders, counts=counts)
            return index._with_filter_changes(changes, materialize)

    def _with_filter_changes(
        self, changes: DataFrame, store: Materializer
    ) -> "LineIndex":
        buckets = self.buckets
        filters = (
            changes.select(self._shard(), "low", "is_shared")
            .unionByName(self.filters, allowMissingColumns=True)
            .groupBy("shard")
            .applyInArrow(lambda shard: _update_filter(shard, buckets), _FILTER_SCHEMA)
        )
        return replace(self, filters=store(filters))

    def _drops(self, lines: DataFrame, store: Materializer) -> DataFrame:
        """Return the line numbers to remove, as `dropped`, for each affected document `key`."""
        probes = lines.select("*", self._shard(), lit(False).alias("is_left"))
        filters = self.filters.withColumn("is_left", lit(True))
        # A very common line skews its shard, so split the probes and replicate the filter.
        candidates = apply_to_tiles(
            probes.unionByName(filters, allowMissingColumns=True),
            partial(_probe_filter, buckets=self.buckets),
            lines.schema.simpleString(),
            by=["shard"],
            spread=struct("key", "number"),
            cost=lit(1),
            limit=PROBES_PER_TASK,
            store=store,
        )
        return materialize(
            candidates.join(self.counts.filter("references > 1"), _LINE_HASH_COLUMNS)
            .filter(~col("key.doc_id").eqNullSafe(col("owner")))
            .groupBy("key")
            .agg(collect_set("number").alias("dropped"))
        )

    def _shard(self) -> Column:
        return pmod("high", lit(self.shards)).alias("shard")


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 10, counted: bool = False
) -> DataFrame:
    """Deduplicate like `LineIndex.build(docs).deduplicate(docs)`, but hash each line only once."""
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_extract_line_hashes(docs, min_chars))
        holders = _distinct_line_documents(lines)
        index = LineIndex._from_counts(
            holders, store(_count_line_references(holders)), min_chars, store
        )
        lines_to_drop = index._drops(lines, store)
    return _remove_lines(docs, lines_to_drop, counted)


def _extract_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    schema = f"key {key_type(texts)}, number int, high long, low long"
    return texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), schema)


def _distinct_line_documents(lines: DataFrame) -> DataFrame:
    return lines.select(*_LINE_HASH_COLUMNS, "key.doc_id").dropna().distinct()


def _count_line_references(holders: DataFrame) -> DataFrame:
    reference_count = count("*").alias("references")
    return holders.groupBy(*_LINE_HASH_COLUMNS).agg(
        reference_count, F.min("doc_id").alias("owner")
    )


def _remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, counted: bool
) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    lines = split(text_or_empty("row.text"), "\n")
    is_unchanged = col("dropped").isNull()
    columns = {
        "text": when(is_unchanged, col("row.text")).otherwise(
            evaluate_once(lines, rebuild_text)
        )
    }
    if counted:
        columns["n_lines"] = size(lines).cast("long")
        columns["n_dropped"] = zeroifnull(array_size("dropped")).cast("long")
    return unpack_rows(
        pack_rows(docs, document_key()).join(lines_to_drop, "key", "left"), **columns
    )


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, line_numbers, digests = [], [], bytearray()
        for row, text in enumerate(batch["text"].to_pylist()):
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                # A code point is at most four bytes, so long keys need no decoding.
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    rows.append(row)
                    line_numbers.append(line_number)
                    digests += hashlib.blake2b(key, digest_size=16).digest()
        digest_halves = np.frombuffer(digests, "<i8").reshape(-1, 2)
        yield pa.record_batch(
            {
                "key": batch["key"].take(pa.array(rows, pa.int64())),
                "number": pa.array(line_numbers, pa.int32()),
                "high": digest_halves[:, 0],
                "low": digest_halves[:, 1],
            }
        )


def _load_filter(rows: pa.Table, buckets: int) -> tuple[CuckooFilter, pa.Table]:
    """Split a shard's rows into its filter (empty if none is stored) and the remaining rows."""
    filter_rows = (
        rows.filter(pc.field("table").is_valid()).select(["table", "stash"]).to_pylist()
    )
    data_rows = rows.filter(pc.field("table").is_null())
    return CuckooFilter(buckets, **(filter_rows[0] if filter_rows else {})), data_rows


def _update_filter(rows: pa.Table, buckets: int) -> pa.Table:
    cuckoo_filter, changes = _load_filter(rows, buckets)
    hashes = changes["low"].to_numpy()
    is_shared = changes["is_shared"].to_numpy()
    cuckoo_filter.delete(hashes[~is_shared])
    cuckoo_filter.insert(hashes[is_shared])
    table, stash = cuckoo_filter.to_bytes()
    return pa.table({"shard": rows["shard"][:1], "table": [table], "stash": [stash]})


def _probe_filter(rows: pa.Table, buckets: int) -> pa.Table:
    cuckoo_filter, probes = _load_filter(rows, buckets)
    return probes.filter(cuckoo_filter.contains(probes["low"].to_numpy())).select(
        ["key", "number", *_LINE_HASH_COLUMNS]
    )
