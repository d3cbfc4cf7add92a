"""Tests for near-duplicate embedding grouping against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import embeddings, queries
from tallyhouse.llm.embeddings import group_similar_embeddings
from tallyhouse.llm.multi_index import MultiIndex, rotate_randomly
from tallyhouse.sources.literals import create_small_df
from tests.llm.corpus import read_sample_rows, min_reachable_ids
from tests.support import assert_same_rows, data_dir, collect_tuples


def table(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        {name: lit(0) for name in ("node", "space", "kept")}
    ).repartition(3)


def random_unit_vectors(num_vectors, seed, width=64):
    vectors = np.random.default_rng(seed).normal(size=(num_vectors, width))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = min_reachable_ids(ids.tolist(), zip(*np.nonzero(adjacency), strict=True))
    neighbor_counts = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, n, root, i == root)
        for i, n, root in zip(ids.tolist(), neighbor_counts, roots, strict=True)
    ]


def test_nearest_cells_are_sorted_by_distance():
    vectors = random_unit_vectors(300, 1, width=9)
    index = MultiIndex.fit(vectors, 6)
    left_codebook, right_codebook = index.codebooks
    centroids = np.array(
        [
            np.concatenate([left, right])
            for left in left_codebook
            for right in right_codebook
        ]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for num_probes in (1, 4, 36):
        assert (
            index.nearest_cells(vectors, num_probes)
            == cells_by_distance[:, :num_probes]
        ).all()


def test_handles_edge_cases(spark):
    def make_vector(degrees, norm=1.0):
        return [
            norm * math.cos(math.radians(degrees)),
            norm * math.sin(math.radians(degrees)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (3, make_vector(0), 1),
        (2, make_vector(21.5, 1e200), 1),
        (1, make_vector(43, 1e-200), 1),
        (4, make_vector(64.6), 1),
        (5, make_vector(0), 2),
        (6, [1.0, 0.0, 0.0], 1),
        *[(7, make_vector(180), 1)] * 2,
        (None, make_vector(181), 1),
        (8, make_vector(0), None),
        (9, make_vector(0), None),
        *((10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)),
    ]
    connected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (None, 2, 7, False),
    ]
    singletons = [(n, 0, n, True) for n in (4, 5, 6, *range(8, 22))]
    actual = collect_tuples(group_similar_embeddings(table(spark, rows), recall=1))
    assert_same_rows(actual, [*connected, *[(7, 2, 7, True)] * 2, *singletons])


@pytest.mark.parametrize(
    "per_cell", [64, 2], ids=["a cell a region", "many cells a region"]
)
def test_dense_cluster_neighbor_counts_are_exact_across_tiles(
    spark, monkeypatch, per_cell
):
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", per_cell)
    monkeypatch.setattr(embeddings, "TILE_NUMBERS", 50 * 64)
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)
    dense_cluster = random_unit_vectors(1, 2) + 0.27 * random_unit_vectors(200, 3)
    vectors = np.vstack(
        [random_unit_vectors(250, 4), dense_cluster, dense_cluster[:20]]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    assert_same_rows(
        collect_tuples(group_similar_embeddings(table(spark, rows), recall=1)),
        brute_force(rows),
    )


def test_recall_of_pairs_just_above_the_threshold(spark):
    originals = random_unit_vectors(8000, 5)
    vectors = np.vstack(
        [
            originals,
            rotate_randomly(originals[:3000], 0.931),
            rotate_randomly(originals[3000:5000], 0.929),
        ]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    duplicates = (
        group_similar_embeddings(table(spark, rows), sample_size=2000)
        .filter("NOT kept")
        .collect()
    )
    assert all(row.vec_id - 8000 == row.component_id < 3000 for row in duplicates)
    assert len(duplicates) >= 0.97 * 3000


def test_handles_empty_input(spark):
    assert group_similar_embeddings(table(spark, [])).count() == 0


def test_matches_brute_force_on_sample_embeddings(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding", "label")
    actual = collect_tuples(
        queries.near_duplicate_embeddings(spark, data_dir("sf0.01"))
    )
    assert_same_rows(actual, brute_force(rows))
