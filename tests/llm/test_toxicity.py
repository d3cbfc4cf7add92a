"""Tests for the toxicity classifier chain, evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, regexp_count

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import HashIndex
from tallyhouse.llm.chain import (
    NUM_DENSE_FEATURES,
    extract_features,
    predict_out_of_fold,
    hash_terms,
)
from tallyhouse.llm.shingles import split_normalised_words
from tallyhouse.llm.toxicity import (
    drop_toxic,
    fit_chain,
    sample_labelled_documents,
    score_toxicity,
)
from tallyhouse.sources.literals import create_small_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_text,
)
from tests.support import assert_same_rows, data_dir, collect_tuples

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
# Made-up placeholders for abusive words.
INSULT, THREAT = "zorblat", "vrakkusz"


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = [], []
    for n in range(400):
        is_insult, is_threat = n % 10 == 0, n % 14 == 0
        rows.append(
            (n, f"{make_text(30, n)} {f'{INSULT}{n} ' * is_insult}{THREAT * is_threat}")
        )
        labels.append(
            (
                n,
                int(is_insult),
                None if n % 3 == 1 else int(is_threat),
                int(is_insult or is_threat),
            )
        )
    edge_case_labels = [labels[0], (None, 1, 1, 1), (999, 1, 1, 1), (400, 0, 0, 0)]
    docs_df = make_documents_df(spark, [*rows, rows[1], (400, None), (None, "no id")])
    training_df = sample_labelled_documents(
        docs_df, create_small_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )
    return fit_chain(training_df, CATEGORIES)


EDGE_CASE_ROWS = [
    (1, f"{make_text(30, 'a')} {INSULT.upper()}ish!"),
    (2, f"{make_text(40_000, 'b')} {THREAT}"),
    (3, make_text(40_000, "c")),
    *[(4, make_text(30, "d"))] * 2,
    (None, f"{make_text(30, 'e')} {THREAT}"),
    (5, None),
    (6, ""),
]


def test_distinguishes_categories_using_full_text(spark, chain):
    scores = collect_tuples(
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), chain)
    )
    actual = [
        (doc_id, is_toxic, insult > 0.5, threat > 0.5)
        for doc_id, is_toxic, insult, threat, _ in scores
    ]
    expected_toxic = [
        (1, True, True, False),
        (2, True, False, True),
        (None, True, False, True),
    ]
    assert_same_rows(
        actual, [*expected_toxic, *((n, False, False, False) for n in (3, 4, 4, 5, 6))]
    )
    assert (5, False, 0.0, 0.0, 0.0) in scores


def test_drops_only_toxic_rows(spark, chain):
    non_toxic_df = drop_toxic(make_documents_df(spark, EDGE_CASE_ROWS), chain)
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [3, 4, 4, 5, 6]
    assert_extra_columns_preserved(non_toxic_df)
    assert drop_toxic(make_documents_df(spark, []), chain).count() == 0


def test_last_classifier_uses_earlier_predictions(chain):
    assert [
        len(classifier.dense_weights) - NUM_DENSE_FEATURES for classifier in chain.links
    ] == [0, 1, 2]
    assert (chain.links[-1].dense_weights[NUM_DENSE_FEATURES:] > 0).all()


def test_out_of_fold_predictions_have_no_label_leakage():
    texts = pa.array([f"{make_text(9, n)} {INSULT * (n % 5 == 0)}" for n in range(200)])
    features = extract_features(
        texts, HashIndex(hash_terms(split_normalised_words(texts)))
    )
    folds = np.arange(200) % 4
    labels = (np.arange(200) % 5 == 0).astype(float)
    baseline_probs = predict_out_of_fold(features, labels, folds, 12)
    flipped_label_probs = predict_out_of_fold(
        features, np.where(folds == 0, 1 - labels, labels), folds, 12
    )
    assert (baseline_probs[folds == 0] == flipped_label_probs[folds == 0]).all()
    assert (baseline_probs[folds != 0] != flipped_label_probs[folds != 0]).all()


def test_learns_abusive_word_from_four_examples():
    texts = pa.array(
        [f"plain words {INSULT * (n < 4)}" for n in range(400)] + [INSULT, "plain"]
    )
    features = extract_features(
        texts, HashIndex(hash_terms(split_normalised_words(texts)))
    )
    features = features._replace(dense=np.zeros_like(features.dense))
    folds = np.arange(402) // 400
    labels = (np.arange(402) < 52).astype(float)
    abusive_prob, benign_prob = predict_out_of_fold(features, labels, folds, 12)[400:]
    assert benign_prob < 0.5 < abusive_prob


def test_sample_is_limited_to_max_examples(spark):
    docs_df = make_documents_df(spark, [(n, "text") for n in range(50)])
    labels_df = create_small_df(spark, [(n, 0, 0, 0) for n in range(500)], LABEL_SCHEMA)
    assert sample_labelled_documents(docs_df, labels_df, max_examples=20).count() == 20


def test_drops_no_rows_when_training_set_is_empty(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    untrained_chain = fit_chain(
        sample_labelled_documents(docs_df, create_small_df(spark, [], LABEL_SCHEMA)),
        CATEGORIES,
    )
    assert drop_toxic(docs_df, untrained_chain).count() == len(EDGE_CASE_ROWS)


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 5 == 0
    scores_df = score_toxicity(
        docs_df.where(is_held_out),
        queries.fit_toxicity_chain(docs_df, labels_df.where(~is_held_out)),
    )
    y_pred, y_true = np.array(
        collect_tuples(scores_df.join(labels_df, "doc_id").select("is_toxic", "toxic"))
    ).T
    assert (y_pred & y_true).sum() >= 0.98 * y_pred.sum()
    assert (y_pred & y_true).sum() >= 0.9 * y_true.sum()


def test_detects_abuse_in_every_language_of_small_corpus(spark):
    # Prefixes of the synthetic abusive words in the sample corpus.
    stems = "achlich|achkeit|réeux|réê|bomente|boco|clown|idiot|loser|moron|scum|stupid|trash"
    folder = data_dir("sf0.01")
    docs_df, labels_df = (
        queries.read_table(spark, folder, t) for t in ("documents", "labels")
    )
    is_abusive = regexp_count("text", lit(rf"(?iU)\b(?:{stems})")) >= 3
    scores_pdf = (
        queries.toxic_documents(spark, folder)
        .join(docs_df.select("doc_id", "lang", is_abusive.alias("abusive")), "doc_id")
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    abusive_pdf = scores_pdf[scores_pdf.abusive.eq(True)]
    assert abusive_pdf[abusive_pdf.lang != "en"].is_toxic.mean() > 0.5
    flagged_unlabelled_pdf = abusive_pdf[
        abusive_pdf.toxic.isna() & abusive_pdf.is_toxic
    ]
    assert set(flagged_unlabelled_pdf.lang) == {"de", "en", "es", "fr"}
    assert (
        scores_pdf[scores_pdf.toxic == 1].groupby("lang").is_toxic.mean() >= 0.7
    ).all()
    assert scores_pdf[scores_pdf.toxic == 0].is_toxic.mean() < 0.01
