"""Cluster near-duplicate documents using MinHash LSH over word shingles.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes that share an LSH bucket join the neighbourhood of the bucket's lowest node, its pivot.
   Full shingle sets are shuffled only for these candidate nodes.
3. Neighbourhoods are compared in blocks of bounded size, each containing the pivot. Alternating
   large-star and small-star steps turn the resulting edges into connected components.
4. A neighbourhood split into several blocks may have undetected edges between them. Its nodes
   that could still match another component are compared in tiles, so no bucket is truncated.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.llm.arrays import to_list_array, iter_text_blocks
from tallyhouse.llm.clusters import with_component_ids
from tallyhouse.llm.minhash import MinHasher
from tallyhouse.llm.rows import (
    document_key,
    key_type,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.shingles import NOT_SPACE, shingle_sets, split_words
from tallyhouse.llm.tiles import apply_to_tiles
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import attach
from tallyhouse.scratch import Materializer, materialize, scratch_tables

# Shingle budget per block. Each set adds a fixed overhead, which also bounds the sets per block.
BLOCK_SHINGLES = 500_000
_SET_OVERHEAD = 500


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents match if their shingle sets
    have a Jaccard similarity of at least `threshold`. Every match is verified on the full sets,
    and a pair exactly at the threshold is missed with probability about `miss_rate`.
    `component_id` is the smallest id in the connected component; `kept` marks rows with that id.

    A text shorter than a shingle forms a single shingle. Null and wordless texts match nothing.
    Duplicate rows get the same result. `component_id` is null only if there is no non-null id.
    """
    rows = _assign_duplicate_groups(
        docs, MinHasher.tuned(threshold, miss_rate), shingle_words
    )
    return rows.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of `near_duplicate_groups`.

    The smallest id is kept, with ties broken by text hash. Duplicate rows are kept only once.
    """
    rows = _assign_duplicate_groups(
        docs, MinHasher.tuned(threshold, miss_rate), shingle_words
    )
    singleton_key = when(col("root").isNull(), col("key"))
    canonical_keys = (
        rows.filter("kept")
        .groupBy("root", singleton_key)
        .agg(F.min("key").alias("key"))
    )
    return unpack_rows(
        pack_rows(docs, document_key())
        .join(canonical_keys, "key", "semi")
        .dropDuplicates(["key"])
    )


def _assign_duplicate_groups(
    docs: DataFrame, hasher: MinHasher, size: int
) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        schema = f"key {key_type(texts)}, n_shingles long, digest binary, buckets array<long>"
        sketches = store(
            texts.mapInArrow(partial(_sketch, hasher=hasher, size=size), schema)
        )
        nodes = store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("key").alias("key"),
                F.min("key.doc_id").alias("first_id"),
                first("buckets").alias("buckets"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        memberships = store(_bucket_memberships(nodes))
        candidates = nodes.join(memberships, "node", "semi").select("key", "node")
        schema = "node long, size long, signature array<int>, shingles array<long>"
        sets = store(
            texts.join(candidates, "key")
            .select("node", "text")
            .dropDuplicates(["node"])
            .mapInArrow(partial(_profile, hasher=hasher, size=size), schema)
        )
        roots = _find_components(memberships, sets, hasher, store)
        components = with_component_ids(
            nodes.select("digest", "node", "first_id"), roots
        )
        component_id = coalesce("component_id", "key.doc_id")
        return materialize(
            sketches.join(components, "digest", "left").select(
                "key",
                "n_shingles",
                "root",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
            )
        )


def _sketch(
    batches: Iterable[pa.RecordBatch], hasher: MinHasher, size: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = shingle_sets(split_words(block["text"], NOT_SPACE), size)
        sets = (shingles[start:end] for start, end in pairwise(offsets))
        buckets = hasher.buckets(hasher.signatures(shingles, offsets))
        yield pa.record_batch(
            {
                "key": block["key"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    hashlib.blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in sets
                ],
                "buckets": to_list_array(buckets.view(np.int64)),
            }
        )


def _profile(
    batches: Iterable[pa.RecordBatch], hasher: MinHasher, size: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = shingle_sets(split_words(block["text"], NOT_SPACE), size)
        yield pa.record_batch(
            {
                "node": block["node"],
                "size": np.diff(offsets),
                "signature": to_list_array(
                    hasher.signatures(shingles, offsets).view(np.int32)
                ),
                "shingles": to_list_array(shingles.view(np.int64), offsets),
            }
        )


def _bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with the `pivot` of every bucket it shares. Pivots pair with themselves."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    pivots = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("entries"))
        .filter("entries > 1")
    )
    return (
        attach(entries, pivots, "bucket", how="inner")
        .select("pivot", "node")
        .distinct()
    )


def _find_components(
    memberships: DataFrame, sets: DataFrame, hasher: MinHasher, store: Materializer
) -> DataFrame:
    """Return the connected component `root` of every `node` that has a match."""
    find_edges = partial(
        apply_to_tiles,
        schema="one long, other long",
        by=["pivot"],
        spread=col("node"),
        cost=col("size") + _SET_OVERHEAD,
        limit=BLOCK_SHINGLES,
        store=store,
    )
    blocks = memberships.join(sets, "node").withColumns(
        {"is_left": col("node") == col("pivot"), "group": col("node")}
    )
    roots = store(connected_components(store(find_edges(blocks, hasher.link_block))))

    was_split = F.sum(col("size") + _SET_OVERHEAD) > BLOCK_SHINGLES
    split_pivots = store(
        blocks.groupBy("pivot").agg(was_split.alias("split")).filter("split")
    )
    if split_pivots.isEmpty():
        return roots
    split_members = store(
        blocks.join(split_pivots, "pivot", "semi")
        .join(roots, "node", "left")
        .select("pivot", "node", "size", coalesce("root", "node").alias("group"))
    )
    candidates = store(
        _assign_comparison_sides(
            store(_prune_by_shingle_overlap(split_members, sets, hasher.threshold))
        )
    )
    if candidates.isEmpty():
        return roots
    new_edges = store(find_edges(candidates.join(sets, "node"), hasher.link_tile))
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _prune_by_shingle_overlap(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the `members` that share enough shingles with other groups to possibly match one.

    This prunes large buckets whose documents only share a passage, with no pairwise comparisons.
    """
    entries = (
        members.select("node", "group")
        .distinct()
        .join(sets, "node")
        .select("node", "group", explode("shingles").alias("shingle"))
    )
    cross_group_flags = entries.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("crosses")
    )
    overlap_counts = (
        attach(entries, cross_group_flags.filter("crosses"), "shingle", how="semi")
        .groupBy("node")
        .agg(count("*").alias("reach"))
    )
    num = threshold.numerator
    denom = threshold.denominator
    candidates = members.join(overlap_counts, "node").filter(
        col("reach") * denom >= col("size") * num
    )
    return candidates.withColumn(
        "largest_partner", floor(col("reach") * (num + denom) / num) - col("size")
    )


def _assign_comparison_sides(candidates: DataFrame) -> DataFrame:
    """Put nodes outside a neighbourhood's largest group on the left and all nodes on the right."""
    min_sizes = candidates.groupBy("pivot").agg(F.min("size").alias("smallest"))
    candidates = attach(candidates, min_sizes, "pivot").filter(
        "largest_partner >= smallest"
    )
    largest_groups = (
        candidates.groupBy("pivot", "group")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "group"))["group"].alias("leader"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        attach(candidates, largest_groups, "pivot", how="inner")
        .withColumn("is_left", explode(lit([True, False])))
        .filter(~col("is_left") | (col("group") != col("leader")))
        .select("pivot", "node", "group", "is_left")
    )
