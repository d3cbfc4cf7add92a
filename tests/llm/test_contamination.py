"""Tests for benchmark contamination detection against brute-force shingle containment."""

import re

from tallyhouse.llm import contamination, queries
from tallyhouse.llm.contamination import drop_contaminated, find_leaks
from tallyhouse.sources.literals import create_small_df
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, make_text, shingles, words
from tests.support import assert_same_rows, data_dir, collect_tuples

QUESTION = words(24, "question")
ESSAY = words(600, "essay")
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    *[(2, make_text(5, "shortest"))] * 2,
    (3, " ".join(ESSAY)),
    (4, "far too vague"),
    (5, None),
    (6, ""),
    (None, make_text(20, "no id")),
]
DOCUMENT_ROWS = [
    (1, f"{make_text(20_000, 1)} {make_text(5, 'shortest')} {make_text(20_000, 2)}"),
    (2, f"Q: {', '.join(QUESTION).upper()}?"),
    (3, " ".join(QUESTION[:20])),
    (4, " ".join(QUESTION[:19])),
    (5, " ".join([*ESSAY[300:], *words(3000, 5), *ESSAY[:300], *QUESTION])),
    (6, f"far too vague {make_text(20, 'no id')}"),
    *[(7, " ".join(QUESTION))] * 2,
    (7, make_text(30, "same id")),
    (None, " ".join(QUESTION)),
    (8, None),
    (9, ""),
]


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def brute_force(rows, items):
    def tokenize(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())

    shingles_by_item = {
        i: shingles(tokenize(text))
        for i, text in items
        if i is not None and tokenize(text)[4:]
    }
    for doc_id, text in rows:
        doc_shingles = shingles(tokenize(text))
        containment = {
            i: len(item_shingles & doc_shingles) / len(item_shingles)
            for i, item_shingles in shingles_by_item.items()
        }
        leaks = {i: score for i, score in containment.items() if score >= 0.8}
        yield doc_id, bool(leaks), sorted(leaks), max(leaks.values(), default=0.0)


def test_handles_edge_cases_with_multiple_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BENCHMARK_BLOCK_BYTES", 2000)
    actual = collect_tuples(
        find_leaks(
            make_documents_df(spark, DOCUMENT_ROWS),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    )
    assert_same_rows(actual, brute_force(DOCUMENT_ROWS, BENCHMARK_ITEMS))
    assert (
        (1, True, [2], 1.0) in actual
        and (3, True, [1], 0.8) in actual
        and (4, False, [], 0.0) in actual
    )


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, DOCUMENT_ROWS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [4, 6, 7, 8, 9]
    corpus.assert_extra_columns_preserved(clean_df)


def test_detects_long_benchmark_lines_and_ignores_short_ones(spark):
    lines = [make_text(13, "long"), make_text(30, "removed"), make_text(12, "short")]
    benchmark_df = make_benchmark_df(
        spark, [(1, "\n".join(lines)), (2, None), (3, ""), (None, lines[2])]
    )
    rows = [(1, f"{make_text(50, 1)} {lines[0]}"), (2, lines[2]), (3, " ".join(lines))]
    leaks_df = find_leaks(
        make_documents_df(spark, rows), contamination.with_long_lines(benchmark_df)
    )
    assert_same_rows(
        collect_tuples(leaks_df.select("doc_id", "item_ids")),
        [(1, [1]), (2, []), (3, [1])],
    )


def test_handles_empty_input(spark):
    assert drop_contaminated(
        make_documents_df(spark, DOCUMENT_ROWS), make_benchmark_df(spark, [])
    ).count() == len(DOCUMENT_ROWS)
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_matches_brute_force_on_sample_corpus(spark):
    rows = corpus.read_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            is_contaminated,
            max_containment,
            len(item_ids),
            ",".join(map(str, item_ids)),
        )
        for doc_id, is_contaminated, item_ids, max_containment in brute_force(
            rows, corpus.read_sample_rows("benchmark", "item_id", "text")
        )
    ]
    assert_same_rows(
        collect_tuples(queries.benchmark_leaks(spark, data_dir("sf0.01"))), expected
    )
