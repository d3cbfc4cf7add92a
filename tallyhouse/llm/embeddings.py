"""Group near-duplicate embeddings with an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is assigned to a cell of the index
grid and probes its nearest cells, where it is compared with their vectors by exact cosine
similarity. The number of probes is calibrated against a brute-force search.

A vector's nearest cells span only a few grid rows. Rows are therefore grouped into regions, and
a vector is shuffled once per region, not once per cell. Skewed regions are split into tiles,
which return neighbour counts and a spanning forest but never the pairs themselves.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    flatten_lists,
    counts_to_offsets,
    offsets_to_segment_ids,
)
from tallyhouse.llm.clusters import with_component_ids
from tallyhouse.llm.multi_index import MultiIndex, rotate_randomly, unit_vectors
from tallyhouse.llm.tiles import apply_to_tiles
from tallyhouse.operators.components import connected_components
from tallyhouse.scratch import Materializer, materialize, scratch_tables

# The grid is sized so that the largest label has about this many vectors per cell.
VECTORS_PER_CELL = 64
# Limit on vector components plus cell ids on each side of a tile, to bound task memory.
TILE_NUMBERS = 2_000_000
# Maximum number of vectors on each side of one matrix multiplication.
BLOCK_VECTORS = 2048
BRUTE_FORCE_QUERIES = 512
_SAMPLES_PER_CENTROID = 8
_ROTATED_QUERIES = 4096


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 32_768,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings`.

    Vectors with the same `label` and dimension are linked if their cosine similarity, in double
    precision, is at least `threshold`. There are no false positives. Recall is about `recall` for
    pairs exactly at the threshold and higher for closer pairs. `component_id` is the smallest id
    in the connected component, and `kept` is true if it equals the row's id. Codebooks are fitted
    on at most `sample_size` vectors, sampled by hash, but every row is indexed.

    A row has no links if its label is null, or its `embedding` is null, empty or zero or has a
    null or non-finite component. Duplicate rows link to each other. `component_id` is null only
    if every id in the component is null.
    """
    if not (-1 <= threshold < 1 and 0 < recall <= 1):
        raise ValueError("threshold must be in [-1, 1) and recall in (0, 1]")
    with scratch_tables(embeddings.sparkSession) as store:
        rows = _with_digests(embeddings)
        nodes = store(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest", "space", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        matches = store(
            _find_similar_nodes(nodes, threshold, recall, sample_size, store)
        )
        roots = store(connected_components(matches.select("node", "anchor")))
        neighbour_counts = matches.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        clustered_nodes = with_component_ids(
            nodes.drop("embedding").join(neighbour_counts, "node", "left"), roots
        )
        component_id = coalesce("component_id", "vec_id")
        return materialize(
            rows.join(clustered_nodes, "digest", "left").select(
                "vec_id",
                (zeroifnull("partners") + zeroifnull(col("copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key `space` (dimension and label) and, for valid rows, a 128-bit `digest`."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    digest_halves = [
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    ]
    return embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        concat_ws(" ", array_size("embedding"), col("label").cast("string")).alias(
            "space"
        ),
        when(is_valid, struct(*digest_halves)).alias("digest"),
    )


def _find_similar_nodes(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    store: Materializer,
) -> DataFrame:
    """Return the neighbour count (`partners`) and a connected `anchor` per tile and linked `node`."""
    schema = "node long, partners long, anchor long"
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0]
    if max_space_size is None:
        return nodes.sparkSession.createDataFrame([], schema)
    sample = _sample_nodes(nodes, sample_size)
    num_centroids = min(
        math.sqrt(max_space_size / VECTORS_PER_CELL),
        len(sample) / _SAMPLES_PER_CENTROID,
    )
    index = MultiIndex.fit(
        unit_vectors(sample["embedding"]), max(math.ceil(num_centroids), 2)
    )
    num_probes = _calibrate_probe_count(index, nodes, sample, threshold, recall)

    @arrow_udf("array<long>")
    def get_probe_cells(embeddings: pa.Array) -> pa.Array:
        cells = index.nearest_cells(unit_vectors(embeddings), num_probes)
        # Compare two cells only in the higher-numbered one, so that no pair is counted twice.
        should_probe = cells >= cells[:, :1]
        return to_list_array(
            cells[should_probe], counts_to_offsets(should_probe.sum(axis=1))
        )

    columns = ["space", "node", "copies", "embedding"]
    nodes_with_cells = store(
        nodes.select(*columns, get_probe_cells("embedding").alias("cells"))
    )
    region_size = _cells_per_region(index)
    regions = array_distinct(transform("cells", lambda cell: floor(cell / region_size)))
    region_probes = nodes_with_cells.select(
        "*", posexplode(regions).alias("stop", "region")
    ).withColumns(
        {
            "home": col("cells")[0],
            "cells": F.filter(
                "cells", lambda cell: floor(cell / region_size) == col("region")
            ),
        }
    )
    # In its own region, a vector is both a query (left side) and a candidate (right side).
    sides = when(col("stop") == 0, lit([True, False])).otherwise(lit([True]))
    return apply_to_tiles(
        region_probes.withColumn("is_left", explode(sides)).drop("stop"),
        partial(_compare_tile, threshold=threshold, block=BLOCK_VECTORS),
        schema,
        by=["space", "region"],
        spread=col("node"),
        cost=F.size("embedding") + F.size("cells"),
        limit=TILE_NUMBERS,
        store=store,
    )


def _cells_per_region(index: MultiIndex) -> int:
    """Return the number of cells that fill half a tile, in whole grid rows if possible."""
    cells_per_row = len(index.codebooks[0])
    dim = sum(codebook.shape[1] for codebook in index.codebooks)
    num_cells = max(TILE_NUMBERS // (2 * VECTORS_PER_CELL * dim), 1)
    return num_cells // cells_per_row * cells_per_row or num_cells


def _sample_nodes(nodes: DataFrame, size: int) -> pa.Table:
    """Return up to `size` nodes with the lowest digests, sorted by digest."""
    # Digests are uniform, so prefilter to avoid collecting the lowest `size` from every partition.
    cutoff = 2.0**64 * (2 * size + 100) / nodes.count() - 2.0**63
    sample = nodes.filter(col("digest.high") < cutoff).orderBy("digest").limit(size)
    return sample.select("node", "space", "embedding").toArrow()


def _calibrate_probe_count(
    index: MultiIndex,
    nodes: DataFrame,
    sample: pa.Table,
    threshold: float,
    recall: float,
) -> int:
    """Return the probe count that reaches `recall` on real pairs and on pairs at the threshold."""
    vectors = unit_vectors(sample["embedding"][:_ROTATED_QUERIES])
    threshold_cells = index.nearest_cells(rotate_randomly(vectors, threshold), 1)[:, 0]
    queries = sample.take(np.arange(min(BRUTE_FORCE_QUERIES, len(sample))))
    search = partial(
        _brute_force_search, index=index, queries=queries, threshold=threshold
    )
    # At most one row per query and cell, regardless of how many neighbours a query has.
    ground_truth = nodes.select(*sample.column_names).mapInArrow(
        search, "query long, cell long"
    )
    ground_truth = ground_truth.distinct().toArrow()
    return max(
        index.probes_for_recall(vectors, threshold_cells, recall),
        index.probes_for_recall(
            vectors[ground_truth["query"].to_numpy()],
            ground_truth["cell"].to_numpy(),
            recall,
        ),
    )


def _brute_force_search(
    batches: Iterable[pa.RecordBatch],
    index: MultiIndex,
    queries: pa.Table,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the cells that contain each query's true neighbours."""
    query_vectors = unit_vectors(queries["embedding"])
    for batch in batches:
        vectors = unit_vectors(batch["embedding"])
        dim = min(query_vectors.shape[1], vectors.shape[1])
        query, row = np.nonzero(
            query_vectors[:, :dim] @ vectors[:, :dim].T >= threshold
        )
        is_link = np.asarray(queries["space"])[query] == np.asarray(batch["space"])[row]
        is_link &= np.asarray(queries["node"])[query] != np.asarray(batch["node"])[row]
        neighbours, inverse = np.unique(row[is_link], return_inverse=True)
        cells = index.nearest_cells(vectors[neighbours], 1)[inverse, 0]
        query, cell = np.divmod(
            np.unique(query[is_link] * index.cells + cells), index.cells
        )
        yield pa.record_batch({"query": query, "cell": cell})


def _compare_tile(tile: pa.Table, threshold: float, block: int) -> pa.Table:
    vectors = unit_vectors(tile["embedding"])
    nodes, copies, assigned_cells = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    results = {name: [np.empty(0, np.int64)] for name in ("node", "partners", "anchor")}
    for queries, candidates in _iter_candidate_blocks(tile, block):
        is_cross_cell = assigned_cells[queries] != assigned_cells[candidates[0]]
        adjacency = vectors[queries] @ vectors[candidates].T >= threshold
        adjacency &= is_cross_cell[:, None] | (nodes[queries, None] < nodes[candidates])
        row_mask = adjacency.any(axis=1)
        column_mask = adjacency.any(axis=0)
        queries = queries[row_mask]
        candidates = candidates[column_mask]
        adjacency = adjacency[row_mask][:, column_mask]
        results["node"] += [nodes[queries], nodes[candidates]]
        results["partners"] += [
            adjacency @ copies[candidates],
            copies[queries] @ adjacency,
        ]
        results["anchor"] += [nodes[queries[_bipartite_component_roots(adjacency)]]]
    return pa.table({name: np.concatenate(parts) for name, parts in results.items()})


def _iter_candidate_blocks(
    tile: pa.Table, block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's query and candidate row indices, at most `block` per side at a time."""
    is_left = tile["is_left"].to_numpy()
    assigned_cells = tile["home"].to_numpy()
    cells, offsets = flatten_lists(tile["cells"])
    row_indices = offsets_to_segment_ids(offsets)
    query_blocks = _blocks_by_cell(
        row_indices[is_left[row_indices]], cells[is_left[row_indices]], block
    )
    candidate_blocks = _blocks_by_cell(
        np.flatnonzero(~is_left), assigned_cells[~is_left], block
    )
    for cell, blocks in candidate_blocks.items():
        yield from product(query_blocks.get(cell, []), blocks)


def _blocks_by_cell(
    rows: np.ndarray, cells: np.ndarray, block: int
) -> dict[int, list[np.ndarray]]:
    unique_cells, counts = np.unique(cells, return_counts=True)
    groups = np.split(rows[np.argsort(cells)], counts.cumsum())[:-1]
    return {
        cell: np.split(group, range(block, len(group), block))
        for cell, group in zip(unique_cells.tolist(), groups, strict=True)
    }


def _bipartite_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest connected row index for each row, then column, of a bipartite graph."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in range(len(row_roots)):
        frontier = [root] if row_roots[root] < 0 else []
        while len(frontier):
            row_roots[frontier] = root
            reached = adjacency[frontier].any(axis=0) & (column_roots < 0)
            column_roots[reached] = root
            frontier = np.flatnonzero(
                adjacency[:, reached].any(axis=1) & (row_roots < 0)
            )
    return np.concatenate([row_roots, column_roots])
