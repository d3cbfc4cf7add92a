"""Tests for curriculum mixing against independently computed targets and positions."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit, posexplode

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    mix_sources,
    plan_mix,
    assign_schedules_round_robin,
    training_order,
)
from tallyhouse.sources.literals import create_small_df
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_extra_columns_preserved,
    read_sample_rows,
)
from tests.support import assert_same_rows, data_dir, get_final_plan, collect_tuples


def make_source_documents_df(spark, rows):
    docs_df = create_small_df(spark, rows, "doc_id long, text string, source string")
    return docs_df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def make_schedules_df(spark, **weights):
    return create_small_df(
        spark, list(weights.items()), "source string, schedule array<double>"
    )


def compute_redistributed_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while weights:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in weights
                if shares[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(plan_rows, rows):
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan_rows], doc_sizes
    )
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    for source, target in compute_redistributed_targets(source_sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            r.source_size == source_sizes[source] and r.target == pytest.approx(target)
            for r in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


EDGE_CASE_ROWS = [
    *((n, "word " * (1 + n % 9), "hot") for n in range(300)),
    *(
        (300 + n, "a\tb\r\nc\xa0d", source)
        for n, source in enumerate(["B", "a", "é", None] * 12)
    ),
    *[(400, "the same row", "a")] * 3,
    (None, "no id", "B"),
    (401, None, "hot"),
    (402, "", "void"),
    (403, "long " * 2000, "z"),
]


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, many_slices):
    docs_df = make_source_documents_df(spark, EDGE_CASE_ROWS)
    curriculum_df = assign_schedules_round_robin(docs_df, queries.CURRICULUM)
    plan_rows = plan_mix(docs_df, curriculum_df, 1.5).collect()
    assert_meets_targets(plan_rows, EDGE_CASE_ROWS)
    assert_same_rows(
        plan_mix(docs_df.repartition(5), curriculum_df, 1.5).collect(), plan_rows
    )


def test_cumulative_word_counts_follow_source_schedules(spark):
    weights = {"fading": [4.0, 0.0], "flat": [2.0], "paused": [6.0, 0.0, 0.0, 6.0]}
    docs_df = make_source_documents_df(
        spark, [(n, "word", source) for source in weights for n in range(500)]
    )
    order_pdf = training_order(
        plan_mix(docs_df, make_schedules_df(spark, **weights))
    ).toPandas()
    assert order_pdf.sort_values("step").position.is_monotonic_increasing
    assert sorted(order_pdf.step) == list(range(1500))
    positions = np.linspace(0, 1, 20_001)
    for source, knots in weights.items():
        cumulative_weights = np.interp(
            positions, np.linspace(0, 1, len(knots)), knots
        ).cumsum()
        cumulative_words = np.searchsorted(
            np.sort(order_pdf.position[order_pdf.source == source]), positions
        )
        assert (
            np.abs(
                cumulative_words - 500 * cumulative_weights / cumulative_weights[-1]
            ).max()
            < 0.6
        )


def test_caps_targets_at_max_epochs_and_skips_unweighted_sources(spark):
    docs_df = make_source_documents_df(
        spark,
        [(1, "a b", "one"), (2, "c", "two"), (3, "d", "off"), (4, "e", "unlisted")],
    )
    plan_df = plan_mix(
        docs_df,
        make_schedules_df(spark, one=[1.0], two=[9.0], off=[0.0]),
        budget=9,
        max_epochs=3,
    )
    expected = [(1, 6.0, 6), (2, 3.0, 3), (3, 0.0, 0), (4, 0.0, 0)]
    assert_same_rows(
        collect_tuples(plan_df.select("doc_id", "target", "taken")), expected
    )


def test_returns_documents_in_training_order(spark):
    docs_df = make_source_documents_df(spark, EDGE_CASE_ROWS)
    curriculum_df = assign_schedules_round_robin(docs_df, queries.CURRICULUM)
    mixed_df = mix_sources(docs_df, curriculum_df, 1.5)
    actual = collect_tuples(mixed_df.select("doc_id", "epoch", "position"))
    assert [row[2] for row in actual] == sorted(row[2] for row in actual)
    expected_df = plan_mix(docs_df, curriculum_df, 1.5).select(
        "doc_id", posexplode("positions")
    )
    assert_same_rows(actual, collect_tuples(expected_df))
    assert_extra_columns_preserved(mixed_df)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(mixed_df)
    )


def test_overwrites_existing_epoch_and_position_columns(spark):
    docs_df = make_source_documents_df(spark, [(1, "two words", "web")])
    docs_df = docs_df.withColumns(
        {"epoch": lit("old"), "position": create_map(lit(1), lit(2))}
    )
    mixed_df = mix_sources(docs_df, make_schedules_df(spark, web=[1.0]), budget=2)
    assert mixed_df.columns == docs_df.columns
    assert collect_tuples(mixed_df.select("epoch", "position")) == [
        (0, 0.25),
        (1, 0.75),
    ]


def test_handles_empty_input(spark):
    docs_df = make_source_documents_df(spark, [])
    assert (
        mix_sources(
            docs_df, assign_schedules_round_robin(docs_df, queries.CURRICULUM)
        ).count()
        == 0
    )


def test_meets_targets_on_sample_corpus(spark):
    plan_rows = queries.curriculum_mix(spark, data_dir("sf0.01")).collect()
    assert_meets_targets(
        plan_rows, read_sample_rows("documents", "doc_id", "text", "source")
    )
    assert all((row.first_step is None) == (row.taken == 0) for row in plan_rows)
