"""End-to-end tests for the corpus pipeline, using documents that exercise every stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyhouse.sources.literals import create_small_df
from tests.llm.corpus import CLASHING_COLUMNS, assert_extra_columns_preserved, make_text

SCHEMA = "doc_id long, text string, source string"
FOOTER = "a footer on many pages"
# Made-up placeholder for an abusive word.
INSULT = "zorblat"


def write_corpus(spark, folder, rows):
    docs_df = create_small_df(spark, rows, SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    labels = [(n, 1, int(n % 10 == 0)) for n in range(150)]
    tables = {
        "documents": docs_df.withColumns(
            {name: lit(name) for name in CLASHING_COLUMNS}
        ),
        "labels": create_small_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, make_text(20, "item"))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_applies_every_stage(spark, tmp_path):
    texts = {
        n: f"{make_text(40, n)}{f' {INSULT}' * (n % 10 == 0)}\n{FOOTER}"
        for n in range(200)
    }
    texts |= {
        201: texts[3],
        202: f"{make_text(40, 4)} more",
        203: f"{make_text(300, 203)} {make_text(20, 'item')}",
        204: None,
        205: "",
        None: make_text(40, "no id"),
    }
    rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    docs_df = write_corpus(spark, tmp_path, [*rows, rows[7]])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert mixed_df.dtypes[:-2] == docs_df.dtypes
    assert_extra_columns_preserved(mixed_df)
    first_epoch_rows = mixed_df.filter("epoch = 0").collect()
    expected = {n: make_text(40, n) for n in range(200) if n % 10} | {
        1: texts[1],
        None: texts[None],
    }
    assert {row.doc_id: row.text for row in first_epoch_rows} == expected
    assert len(first_epoch_rows) == len(expected)
    assert all(row.n_chars == len(row.text) for row in first_epoch_rows)
    assert mixed_df.count() == pytest.approx(1.5 * len(expected), abs=1)


def test_handles_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
