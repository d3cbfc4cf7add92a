"""Tests for line deduplication, the line index and its underlying cuckoo filter."""

from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.llm import lines, queries
from tallyhouse.llm.cuckoo import CuckooFilter
from tallyhouse.llm.lines import LineIndex, deduplicate_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_text,
)
from tests.support import assert_same_rows, data_dir, collect_tuples


def brute_force(rows):
    def normalise(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= 10:
                ids_by_line[normalise(line)].add(doc_id)
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in all_lines
            if len(ids_by_line[normalise(x)]) < 2
            or min(ids_by_line[normalise(x)]) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(all_lines), len(
            all_lines
        ) - len(retained_lines)


def assert_deduplicated(result_df, rows):
    actual = collect_tuples(result_df.select("doc_id", "text", "n_lines", "n_dropped"))
    assert_same_rows(actual, brute_force(rows))


@pytest.mark.parametrize("keys", [3800, 5000], ids=["nearly full", "overfull"])
def test_cuckoo_filter_removes_only_deleted_keys(keys):
    present, absent = np.random.default_rng(0).integers(
        2**64, size=(2, keys), dtype=np.uint64
    )
    cuckoo = CuckooFilter(1024)
    cuckoo.insert(present)
    cuckoo = CuckooFilter(1024, *cuckoo.to_bytes())
    assert cuckoo.contains(present).all() and cuckoo.contains(absent).mean() < 0.002
    cuckoo.delete(present[::2])
    assert (
        cuckoo.contains(present[1::2]).all()
        and cuckoo.contains(present[::2]).mean() < 0.002
    )
    cuckoo.delete(present[1::2])
    assert cuckoo.to_bytes() == CuckooFilter(1024).to_bytes()


def test_keys_with_colliding_fingerprints_are_deleted_individually():
    colliding_keys = (np.arange(12, dtype=np.uint64) << 20) + (7 << 48)
    cuckoo = CuckooFilter(16)
    cuckoo.insert(colliding_keys)
    cuckoo.delete(colliding_keys[1:])
    assert cuckoo.contains(colliding_keys[:1]).all()
    cuckoo.delete(colliding_keys[:1])
    assert not cuckoo.contains(colliding_keys).any()


def test_deduplicates_edge_case_rows_and_skewed_lines(spark, monkeypatch):
    monkeypatch.setattr(lines, "PROBES_PER_TASK", 500)
    rows = [
        (3, "ten chars!\nnine char\nééééééééé\n \tShared Line \r\nÉCLAIR ÉCLAIR\n"),
        (2, "shared line\nshared line\nnine char\nééééééééé\néclair éclair"),
        (4, "TEN CHARS!\n\nshared line"),
        *[(5, "only in one id\nshared line")] * 2,
        (5, "only in one id\nanother text"),
        (None, "shared line\nonly in one id"),
        (6, None),
        (7, ""),
        (8, "\n".join(["shared line", "own line of eight"] * 3000)),
        *((n, f"{make_text(4, n)}\nshared line") for n in range(10, 60)),
    ]
    result_df = deduplicate_lines(make_documents_df(spark, rows), counted=True)
    assert_deduplicated(result_df, rows)
    assert_extra_columns_preserved(result_df)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rows = [
        (n, f"pair number {n // 2}\nthe common footer\n{make_text(4, n)}")
        for n in range(12)
    ]
    initial_df = make_documents_df(spark, rows[3:8])
    incremental_df = make_documents_df(spark, rows[:4] + rows[8:])
    initial_index = LineIndex.build(initial_df)
    initial_index.insert(incremental_df).save(str(tmp_path / "index"))
    index_after_insert = LineIndex.load(spark, str(tmp_path / "index"))
    assert_deduplicated(
        index_after_insert.deduplicate(make_documents_df(spark, rows), counted=True),
        rows,
    )

    index_after_delete = index_after_insert.delete(
        make_documents_df(spark, [*rows[:3], *rows[8:], (99, "unknown"), (None, "")])
    )
    assert_deduplicated(
        index_after_delete.deduplicate(initial_df, counted=True), rows[3:8]
    )
    assert_same_rows(
        collect_tuples(index_after_delete.counts), collect_tuples(initial_index.counts)
    )
    tables = [
        np.frombuffer(row.table, np.uint16)
        for row in index_after_delete.filters.collect()
    ]
    assert (
        np.count_nonzero(tables)
        == initial_index.counts.filter("references > 1").count()
        == 3
    )


def test_filters_resize_as_shared_lines_are_added(spark):
    rows = [(n, "\n".join(f"line number {k}" for k in range(900))) for n in (1, 2)]
    empty_index = LineIndex.build(make_documents_df(spark, []))
    index = empty_index.insert(make_documents_df(spark, rows))
    assert index.buckets > empty_index.buckets
    assert_deduplicated(
        index.deduplicate(make_documents_df(spark, rows), counted=True), rows
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).count() == 0


def test_matches_duckdb_on_sample_corpus(spark):
    folder = data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = connection.sql(load_definition("shared_lines")).fetchall()
    assert_same_rows(collect_tuples(queries.shared_lines(spark, folder)), expected)
