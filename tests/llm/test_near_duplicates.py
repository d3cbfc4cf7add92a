"""Tests for MinHash near-duplicate groups against exact pairwise Jaccard similarity."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import near_duplicates, queries
from tallyhouse.llm.minhash import MinHasher
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.shingles import NOT_SPACE, shingle_sets, split_words
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, make_text, shingles, words
from tests.support import assert_same_rows, data_dir, collect_tuples


def get_shingle_set(text):
    return shingles((text or "").encode().lower().split())


def brute_force(rows, threshold_pct):
    ids = [doc_id for doc_id, _ in rows]
    sets = [get_shingle_set(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * len(left | right)
    ]
    roots = corpus.min_reachable_ids(ids, edges)
    return [
        (i, len(shingle_set), root, i == root)
        for i, shingle_set, root in zip(ids, sets, roots, strict=True)
    ]


def apply_edits(base_words, num_edits, seed):
    edited_words = list(base_words)
    for position in random.Random(seed).sample(range(len(base_words)), num_edits):
        edited_words[position] = f"edit{seed}at{position}"
    return " ".join(edited_words)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAéÉ \n\v\0", "abcdefgh"])).map("".join), max_size=6
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    values, offsets = shingle_sets(
        split_words(pa.array(texts, pa.string()), NOT_SPACE), 5
    )
    hashed_sets = [set(values[start:end]) for start, end in pairwise(offsets)]
    exact_sets = [get_shingle_set(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in exact_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    hasher = MinHasher.tuned(0.8, 1e-6)
    num_pairs = 2000
    unions = np.random.default_rng(1).integers(
        2**64, size=(num_pairs, 100), dtype=np.uint64
    )
    offsets = np.arange(num_pairs + 1) * 90
    left, right = (
        hasher.signatures(x.ravel(), offsets) for x in (unions[:, :90], unions[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.005)
    assert (left == right).sum(axis=1).min() >= hasher.min_agreement
    assert (hasher.buckets(left) == hasher.buckets(right)).any(axis=1).all()


BASE_WORDS = words(104, "base")
EDGE_CASE_ROWS = [
    (5, " ".join(BASE_WORDS)),
    (6, " ".join(BASE_WORDS[:89])),
    (7, " ".join(BASE_WORDS[16:])),
    (8, " ".join(BASE_WORDS[:78])),
    (9, "\t\r\n".join(BASE_WORDS).upper().replace("É", "é")),
    (10, "two words"),
    (11, "TWO  words"),
    (12, "words two"),
    *[(13, make_text(30, 13))] * 2,
    (13, make_text(30, "same id")),
    (None, " ".join(BASE_WORDS)),
    (None, make_text(30, "no id")),
    (14, None),
    (15, ""),
    (16, " \n"),
    (17, make_text(30_000, "long")),
    (18, make_text(29_000, "long")),
]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    actual = collect_tuples(
        near_duplicate_groups(make_documents_df(spark, EDGE_CASE_ROWS), threshold=0.85)
    )
    assert_same_rows(actual, brute_force(EDGE_CASE_ROWS, 85))
    assert {(6, 85, 5, False), (7, 84, 7, True), (8, 74, 5, False)} <= set(actual)


def test_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS), threshold=0.85
    )
    expected_ids = [5, 7, 10, 12, 13, 13, None, 14, 15, 16, 17]
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id")),
        [(doc_id,) for doc_id in expected_ids],
    )
    corpus.assert_extra_columns_preserved(deduplicated_df)


def test_finds_all_matches_in_buckets_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    template_words = words(150, "absent")
    dissimilar_variants = [apply_edits(template_words, 3, seed) for seed in range(60)]
    texts = [
        *dissimilar_variants,
        *(f"{text} again" for text in dissimilar_variants[::2]),
        *(apply_edits(BASE_WORDS, 1 + seed % 2, seed) for seed in range(60)),
        " ".join(BASE_WORDS),
        *(f"{make_text(120, 'passage')} {make_text(25, seed)}" for seed in range(40)),
    ]
    rows = list(enumerate(texts))
    actual = collect_tuples(
        near_duplicate_groups(make_documents_df(spark, rows), threshold=0.85)
    )
    assert_same_rows(actual, brute_force(rows, 85))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_matches_brute_force_on_sample_corpus(spark):
    actual = collect_tuples(queries.near_duplicate_documents(spark, data_dir("sf0.01")))
    assert_same_rows(
        actual, brute_force(corpus.read_sample_rows("documents", "doc_id", "text"), 85)
    )
