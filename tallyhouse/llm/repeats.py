"""Remove repeated substrings using a depth-limited, most-significant-digit radix sort of suffixes.

Suffixes are sorted only by their first `min_bytes` bytes, so the groups that are still tied at
the end are exactly the repeated windows.

Spark runs the leading passes, using a minimizer of the window as the radix digit. Equal windows
share a minimizer, as do long runs of adjacent suffixes, so a run is shuffled as one row instead
of hundreds. Buckets with a single run are pruned before any text is shuffled. Normal-sized
buckets are sorted within tasks, eight bytes per pass. Skewed buckets, caused by very common
passages, go through another Spark pass with a finer digit.

Minimizers only determine partitioning. Equality is checked on the bytes themselves, or on
SHA-256 digests where identical pieces of text are deduplicated before the shuffle.

The same sort finds word-level passages, using 64-bit word hashes as its symbols.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    first,
    inline,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.rows import (
    document_key,
    evaluate_once,
    key_type,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.suffix_sort import (
    WORD_CODE_BYTES,
    digit_runs,
    find_repeats_in_buckets,
    word_codes,
)
from tallyhouse.operators.joins import attach
from tallyhouse.scratch import Materializer, materialize, scratch_tables

# Minimizer length per Spark pass, as a fraction of the window. The last covers the full window.
_ANCHOR_SHARES = (1 / 4, 7 / 8, 63 / 64, 1)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    suffixes_per_task: int = 250_000,
    shared_words: int | None = None,
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes` to every row of `docs`.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs
    elsewhere, in the same document or another. Every occurrence is removed, so duplicate texts
    and rows are emptied; null, empty and shorter texts are unaffected. `removed_spans` holds the
    maximal ranges as (`start`, `end`) byte offsets, end exclusive. `kept_bytes` is binary because
    a span boundary may split a character. Each task sorts about `suffixes_per_task` suffixes at
    once; this setting does not affect the result.

    A passage of many short words can be shorter than `min_bytes`. Setting `shared_words` also adds
    `shared_spans`: the maximal ranges, as word offsets, covered by passages of that many words
    that also occur in another document. Text is split on ASCII whitespace, with A-Z lowercased.
    Rows with the same id and text count as one document here. These spans are only reported and
    do not affect what is removed.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if shared_words is not None and shared_words < 1:
        raise ValueError("shared_words must be at least 1")
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    spans = _find_repeated_spans(
        texts.withColumnRenamed("text", "bytes"), min_bytes, suffixes_per_task
    )

    rows = pack_rows(docs, document_key()).join(spans, "key", "left")
    removed_spans = coalesce("spans", array())
    kept_bytes = evaluate_once(
        text_or_empty("row.text").cast("binary"), partial(_remove_spans, removed_spans)
    )
    new_columns = {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
    if shared_words is not None:
        rows = rows.join(
            _find_shared_passages(texts, shared_words, suffixes_per_task), "key", "left"
        )
        new_columns["shared_spans"] = coalesce("shared", array())
    return unpack_rows(rows, **new_columns)


def _find_shared_passages(texts: DataFrame, n_words: int, limit: int) -> DataFrame:
    """Return, per `key`, the `shared` spans of `n_words`-word passages also found in another key."""
    codes = texts.mapInArrow(word_codes, f"key {key_type(texts)}, bytes binary")
    tagged_codes = codes.withColumn("holder", xxhash64("key"))
    # Word symbols are wider, so lower the suffix limit to keep bytes per task about the same.
    spans = _find_repeated_spans(
        tagged_codes, n_words, max(limit // WORD_CODE_BYTES, 1), WORD_CODE_BYTES
    )
    return spans.withColumnRenamed("spans", "shared")


def _find_repeated_spans(
    texts: DataFrame, depth: int, limit: int, width: int = 1
) -> DataFrame:
    """Return, per `key`, the `spans` of repeated windows of `depth` symbols, each `width` bytes.

    If `texts` has a `holder` column, a window must occur under two distinct values to count.
    """
    texts = texts.filter(length("bytes") >= depth * width)
    texts = texts.withColumn("copies", lit(1).cast("long"))
    anchors = sorted({max(int(fraction * depth), 1) for fraction in _ANCHOR_SHARES})
    with scratch_tables(texts.sparkSession) as store:
        repeated_runs = _find_repeated_suffixes(
            texts, depth, anchors, limit, store, width
        )
        # Storing the result releases this sort's shuffle files before the next sort starts.
        return materialize(store(_covered_spans(repeated_runs, depth)))


def _find_repeated_suffixes(
    texts: DataFrame,
    depth: int,
    anchors: Sequence[int],
    limit: int,
    store: Materializer,
    width: int = 1,
) -> DataFrame:
    """Return runs (`key`, `first`, `suffixes`) of repeated suffixes, recursing on skewed buckets."""
    anchor, *finer_anchors = anchors
    occurrences = store(_pieces_in_shared_buckets(texts, depth, anchor, store, width))
    pieces = _deduplicate_pieces(occurrences)
    bucket_sizes = store(pieces.groupBy("digit").agg(F.sum("suffixes").alias("size")))
    total_size, max_size = bucket_sizes.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()

    def sort_in_tasks(buckets: DataFrame) -> DataFrame:
        partitioned = buckets.withColumn(
            "load", pmod(xxhash64("digit"), lit(total_size // limit + 1))
        )
        return partitioned.groupBy("load").applyInArrow(
            lambda partition: find_repeats_in_buckets(partition, depth, width),
            "key binary, first int, suffixes int",
        )

    if max_size > limit and finer_anchors:
        skewed_buckets = store(bucket_sizes.filter(col("size") > limit).select("digit"))
        skewed_pieces = store(
            pieces.join(skewed_buckets, "digit", "semi").select(texts.columns)
        )
        # Finer passes return fragments. Merge them before the join fans them out to every copy.
        fragments = _find_repeated_suffixes(
            skewed_pieces, depth, finer_anchors, limit, store, width
        )
        repeated_runs = sort_in_tasks(
            pieces.join(skewed_buckets, "digit", "anti")
        ).union(
            _merge_spans(fragments, 1).select("key", "start", col("end") - col("start"))
        )
    else:
        repeated_runs = sort_in_tasks(pieces)
    return (
        occurrences.select("key", "piece", "offset")
        .join(repeated_runs.withColumnRenamed("key", "piece"), "piece")
        .select("key", (col("offset") + col("first")).alias("first"), "suffixes")
    )


def _deduplicate_pieces(occurrences: DataFrame) -> DataFrame:
    """Collapse identical pieces into one row. Repeats within one `holder` don't count as copies."""
    pieces = occurrences.groupBy("digit", col("piece").alias("key"), "suffixes")
    text = first("bytes").alias("bytes")
    copies = F.sum("copies")
    if "holder" not in occurrences.columns:
        return pieces.agg(text, copies.alias("copies"))
    copies = when(F.min("holder") == F.max("holder"), F.max("copies")).otherwise(copies)
    return pieces.agg(text, copies.alias("copies"), F.min("holder").alias("holder"))


def _pieces_in_shared_buckets(
    texts: DataFrame, depth: int, anchor: int, store: Materializer, width: int
) -> DataFrame:
    """Extract the text covered by each run of suffixes that shares its bucket with another run."""
    schema = f"key {key_type(texts)}, digit long, first int, suffixes int, weight long"
    list_runs = partial(digit_runs, depth=depth, anchor=anchor, width=width)
    runs = store(texts.mapInArrow(list_runs, schema))
    shared_buckets = (
        runs.groupBy("digit").agg(F.sum("weight").alias("runs")).filter("runs > 1")
    )
    candidate_runs = (
        attach(runs, shared_buckets, "digit", how="semi")
        .groupBy("key")
        .agg(collect_set(struct("first", "suffixes", "digit")).alias("runs"))
    )

    def extract_piece(run: Column) -> Column:
        n_symbols = run["suffixes"] + depth - 1
        piece = col("bytes").substr(run["first"] * width + 1, n_symbols * width)
        return struct(
            run["digit"].alias("digit"),
            run["first"].alias("offset"),
            run["suffixes"].alias("suffixes"),
            piece.alias("bytes"),
        )

    # Sort by offset so that overlapping pieces are adjacent and compress better.
    pieces = inline(transform(sort_array("runs"), extract_piece))
    return (
        texts.join(candidate_runs, "key")
        .select(*texts.drop("bytes").columns, pieces)
        .withColumn("piece", unhex(sha2("bytes", 256)))
    )


def _covered_spans(repeated_runs: DataFrame, depth: int) -> DataFrame:
    """Merge the windows of repeated suffixes into each document's maximal `spans`."""
    spans = sort_array(collect_list(struct("start", "end")))
    return _merge_spans(repeated_runs, depth).groupBy("key").agg(spans.alias("spans"))


def _merge_spans(runs: DataFrame, depth: int) -> DataFrame:
    """Merge each suffix's first `depth` symbols into maximal (`start`, `end`) spans per `key`."""
    window = Window.partitionBy("key").orderBy("first")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn("end", col("first") + col("suffixes") + depth - 1)
        .withColumn("after_gap", col("first") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window))
        .groupBy("key", "span")
        .agg(F.min("first").alias("start"), F.max("end").alias("end"))
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    segments = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")
