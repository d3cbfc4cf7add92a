"""Tests for the license scan against a brute-force comparison of all blocks and templates."""

import random
import re
from itertools import pairwise

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_texts import PHRASES, TEMPLATES
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, make_text, read_sample_rows
from tests.support import assert_same_rows, data_dir, collect_tuples


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, phrases=PHRASES, templates=TEMPLATES, threshold=0.8):
    stride = 2 * max(
        (len(tokenize_words(template)) for template in templates), default=1
    )
    tokenized_phrases = [
        (tokenize_words(phrase), label) for phrase, label in phrases.items()
    ]
    template_bigrams = [
        (set(pairwise(tokenize_words(template))), label)
        for template, label in templates.items()
    ]
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = range(len(words))
        phrase_matches = [
            (i, label)
            for i in starts
            for tokens, label in tokenized_phrases
            if words[i : i + len(tokens)] == tokens
        ]
        blocks = [
            set(pairwise(words[i : i + 2 * stride + 1])) for i in starts[::stride]
        ]
        containment = [
            (len(bigrams & block) / len(bigrams), label)
            for block in blocks
            for bigrams, label in template_bigrams
        ]
        template_matches = [
            (score, label) for score, label in containment if score >= threshold
        ]
        yield (
            doc_id,
            len(words),
            len(phrase_matches),
            min(phrase_matches, default=[None])[0],
            max(phrase_matches, default=[None])[0],
            ",".join(sorted({label for _, label in phrase_matches})),
            ",".join(sorted({label for _, label in phrase_matches + template_matches})),
            max(template_matches, default=[0.0])[0],
        )


def test_handles_edge_cases(spark):
    reworded_bsd = (
        "Redistribution and use in source and binary forms,\n * with or without modification, "
        "are allowed\n * provided that the following conditions are met:"
    )
    rows = [
        (1, "MIT-License, cc by; CC_BY-NC and the GNU\nGeneral Public License"),
        (2, "mit licensed émit license apache licenseé MİT license gnu general public"),
        (3, f"{make_text(50, 3)} {reworded_bsd} {make_text(50, 4)}"),
        (4, f"{make_text(40_000, 'long')} apache license"),
        (5, f"all rights {make_text(300, 5)} rights reserved"),
        *[(6, "All rights reserved")] * 2,
        (6, "the same id"),
        (None, "cc by"),
        (7, None),
        (8, ""),
    ]
    actual = collect_tuples(scan_licenses(make_documents_df(spark, rows)))
    assert_same_rows(actual, brute_force(rows))
    assert (1, 13, 4, 0, 9, "cc-by,gpl,mit", "cc-by,cc-by-nc,gpl,mit", 1.0) in actual
    assert (3, 121, 0, None, None, "", "bsd", 0.9) in actual


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def make_random_text(num_words):
        return " ".join(rng.choices("abcdefghij", range(1, 11), k=num_words))

    templates = {make_random_text(rng.randint(3, 14)): f"label{n}" for n in range(25)}
    rows = [(n, make_random_text(rng.randint(0, 120))) for n in range(80)]
    actual = scan_licenses(
        make_documents_df(spark, rows), {"j j": "jj"}, templates, threshold
    )
    assert_same_rows(
        collect_tuples(actual), brute_force(rows, {"j j": "jj"}, templates, threshold)
    )


def test_handles_empty_input_and_no_patterns(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    actual = scan_licenses(make_documents_df(spark, [(1, "cc by")]), {}, {})
    assert collect_tuples(actual) == [(1, 2, 0, None, None, "", "", 0.0)]


def test_matches_brute_force_on_sample_corpus(spark):
    actual = collect_tuples(queries.license_findings(spark, data_dir("sf0.01")))
    assert_same_rows(
        actual, brute_force(read_sample_rows("documents", "doc_id", "text"))
    )
