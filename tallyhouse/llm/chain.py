"""A chain of linear text classifiers (Read et al., "Classifier Chains", ECML 2009).

Each link is a logistic regression model for one category. Its features are the text's words and
stems, a few text statistics, and the probabilities predicted by the preceding classifiers.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    HashIndex,
    block_bounds,
    run_start_mask,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.shingles import Words, split_normalised_words, sorted_distinct

# Stems let a model generalise to word forms not seen in training.
STEM_BYTES = (4, 5, 6, 7, 8)
NUM_DENSE_FEATURES = 3

_STEPS = 200
_LEARNING_RATE = 0.15
_LASSO_PENALTY = 0.5
_RIDGE_PENALTY = 0.1
# Columns are multiplied in blocks of about this many entries, to keep temporary arrays small.
_BLOCK_ENTRIES = 65_536

# A `map`-like callable that may run its calls remotely and in parallel.
Mapper = Callable[[Callable, Sequence], Iterable]


class Features(NamedTuple):
    """Sparse term features in COO format (`rows`, `terms`, `amounts`) and a dense row per text."""

    rows: np.ndarray
    terms: np.ndarray
    amounts: np.ndarray
    dense: np.ndarray
    vocabulary_size: int

    def extended(self, probabilities: np.ndarray) -> "Features":
        """Return a copy with `probabilities` appended as a dense column."""
        return self._replace(dense=np.column_stack([self.dense, probabilities]))

    def subset(self, row_mask: np.ndarray) -> "Features":
        """Return the features of the texts selected by `row_mask`."""
        selected = self.entries(row_mask[self.rows])
        return selected._replace(
            rows=(np.cumsum(row_mask) - 1)[selected.rows], dense=self.dense[row_mask]
        )

    def entries(self, entry_mask: np.ndarray) -> "Features":
        """Filter the sparse entries by `entry_mask`, keeping all texts."""
        rows, terms, amounts = (
            array[entry_mask] for array in (self.rows, self.terms, self.amounts)
        )
        return self._replace(rows=rows, terms=terms, amounts=amounts)


class CategoryClassifier(NamedTuple):
    """Logistic regression model for one category."""

    term_weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the probability that each text belongs to the category."""
        products = self.term_weights[features.terms] * features.amounts
        term_scores = np.bincount(features.rows, products, len(features.dense))
        return _logistic(term_scores + features.dense @ self.dense_weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    """Fitted classifiers for `categories`, in prediction order."""

    categories: tuple[str, ...]
    vocabulary: HashIndex
    links: tuple[CategoryClassifier, ...]

    @classmethod
    def fit(
        cls,
        categories: Sequence[str],
        vocabulary: HashIndex,
        features: Features,
        labels: np.ndarray,
        folds: np.ndarray,
        min_g_statistic: float,
        mapper: Mapper = map,
    ) -> "ClassifierChain":
        """Fit one classifier per column of `labels`, where NaN marks a missing label.

        Later classifiers train on out-of-fold probabilities. Each comes from a model that was not
        trained on the example's fold, so it is as uncertain as a prediction on unseen text.
        """
        num_dense = features.dense.shape[1]
        for label in labels.T[:-1]:
            features = features.extended(
                predict_out_of_fold(features, label, folds, min_g_statistic, mapper)
            )

        def fit_category(index: int) -> CategoryClassifier:
            is_labelled = ~np.isnan(labels[:, index])
            inputs = features._replace(dense=features.dense[:, : num_dense + index])
            return _fit_classifier(
                inputs.subset(is_labelled), labels[is_labelled, index], min_g_statistic
            )

        return cls(
            tuple(categories),
            vocabulary,
            tuple(mapper(fit_category, range(len(categories)))),
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text, all zero for texts without words."""
        probabilities = np.zeros((len(texts), len(self.links)))
        for start, end in block_bounds(texts):
            features = extract_features(texts[start:end], self.vocabulary)
            has_words = features.dense[:, 0] > 0
            for classifier in self.links:
                features = features.extended(
                    classifier.probabilities(features) * has_words
                )
            probabilities[start:end] = features.dense[:, NUM_DENSE_FEATURES:]
        return probabilities


def hash_terms(words: Words) -> np.ndarray:
    """Hash each word and its stems, returning one row per word."""
    return np.column_stack(
        [words.hashes(), *(words.stem_hashes(size) for size in STEM_BYTES)]
    )


def extract_features(texts: pa.Array, vocabulary: HashIndex) -> Features:
    """Extract log term frequencies, length, lexical diversity and word byte ratio per text."""
    words = split_normalised_words(texts)
    hashes = hash_terms(words)
    positions, terms = vocabulary.find(hashes.ravel())
    rows = np.searchsorted(words.offsets, positions // hashes.shape[1], "right") - 1
    entries, term_counts = np.unique(
        rows * len(vocabulary.keys) + terms, return_counts=True
    )
    rows, terms = np.divmod(entries, len(vocabulary.keys))

    word_counts = np.diff(words.offsets)
    distinct_counts = np.diff(sorted_distinct(hashes[:, 0].copy(), words.offsets)[1])
    word_bytes = np.diff(counts_to_offsets(words.lengths)[words.offsets])
    text_stats = [
        np.log1p(word_counts) / 5,
        np.log1p(distinct_counts) / np.log(2 + word_counts),
        word_bytes / np.maximum(np.diff(flatten_bytes(texts)[1]), 1),
    ]
    return Features(
        rows,
        terms,
        np.log2(1 + term_counts),
        np.column_stack(text_stats),
        len(vocabulary.keys),
    )


def g_statistic(
    positives: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the G statistic for terms found in `doc_freq` examples, `positives` of them positive.

    The result is zero for terms whose positive rate does not exceed `base_rate`.
    """
    rate = np.maximum(positives / np.maximum(doc_freq, 1), base_rate)
    negative_term = (doc_freq - positives) * np.log(
        np.maximum(1 - rate, 1e-12) / (1 - base_rate)
    )
    return 2 * (positives * np.log(rate / base_rate) + negative_term)


def smoothed_rate(num_positives: float, num_examples: float) -> float:
    """Return the positive rate, smoothed with a weak prior that positives are rare."""
    return (num_positives + 0.01) / (num_examples + 1)


def predict_out_of_fold(
    features: Features,
    label: np.ndarray,
    folds: np.ndarray,
    min_g_statistic: float,
    mapper: Mapper = map,
) -> np.ndarray:
    """Predict each example's probability with a classifier fitted on the other folds."""

    def predict_fold(fold: int) -> np.ndarray:
        holdout_mask = folds == fold
        train_mask = ~holdout_mask & ~np.isnan(label)
        classifier = _fit_classifier(
            features.subset(train_mask), label[train_mask], min_g_statistic
        )
        return classifier.probabilities(features.subset(holdout_mask))

    probabilities = np.zeros(len(label))
    fold_ids = np.unique(folds).tolist()
    for fold, predictions in zip(fold_ids, mapper(predict_fold, fold_ids), strict=True):
        probabilities[folds == fold] = predictions
    return probabilities


def _fit_classifier(
    features: Features, label: np.ndarray, min_g_statistic: float
) -> CategoryClassifier:
    """Fit an elastic-net logistic regression with projected Adam.

    Term weights are constrained to be non-negative, so padding a text with benign words can't
    mask toxic ones. Each term is scaled by its log odds ratio, so discriminative terms are
    penalised less (Wang and Manning, ACL 2012).
    """
    vocab_size = features.vocabulary_size
    base_rate = smoothed_rate(label.sum(), len(label))
    base_log_odds = np.log(base_rate / (1 - base_rate))
    doc_freq = np.bincount(features.terms, minlength=vocab_size)
    positives = np.bincount(features.terms, label[features.rows], vocab_size)
    term_mask = (g_statistic(positives, doc_freq, base_rate) >= min_g_statistic) & (
        doc_freq > 0
    )
    scales = (
        np.log((positives + base_rate) / (doc_freq - positives + 1 - base_rate))
        - base_log_odds
    )[term_mask]
    matrix = _SparseTermMatrix(features.entries(term_mask[features.terms]))
    num_terms = len(scales)
    dense_mean = features.dense.sum(axis=0) / max(len(label), 1)
    centred = features.dense - dense_mean

    params, momentum, variance = np.zeros((3, num_terms + len(dense_mean) + 1))
    for step in range(_STEPS):
        scores = (
            matrix.sum_by_text(params[:num_terms] * scales)
            + centred @ params[num_terms:-1]
        )
        errors = _logistic(scores + params[-1] + base_log_odds) - label
        term_gradient = matrix.sum_by_term(errors) * scales + _LASSO_PENALTY
        gradient = np.concatenate([term_gradient, errors @ centred, [errors.sum()]])
        gradient += _RIDGE_PENALTY * params
        momentum += 0.1 * (gradient - momentum)
        variance += 0.05 * (gradient**2 - variance)
        params -= (
            _LEARNING_RATE * (1 - step / _STEPS) * momentum / (np.sqrt(variance) + 1e-8)
        )
        params[:num_terms] = np.maximum(params[:num_terms], 0)
    term_weights = np.zeros(vocab_size)
    dense_weights = params[num_terms:-1]
    term_weights[term_mask] = params[:num_terms] * scales
    return CategoryClassifier(
        term_weights,
        dense_weights,
        params[-1] + base_log_odds - dense_mean @ dense_weights,
    )


class _SparseTermMatrix:
    """Document-term matrix in CSC format, with one column per term present in the features."""

    def __init__(self, features: Features):
        order = np.argsort(features.terms, kind="stable")
        self.rows = features.rows[order]
        self.amounts = features.amounts[order]
        self.texts = len(features.dense)
        sizes = np.bincount(features.terms)
        self.sizes = sizes[sizes > 0]
        self.offsets = counts_to_offsets(self.sizes)
        block_starts = np.flatnonzero(
            run_start_mask(self.offsets[:-1] // _BLOCK_ENTRIES)
        )
        self.blocks = list(pairwise([*block_starts, len(self.sizes)]))

    def sum_by_text(self, weights: np.ndarray) -> np.ndarray:
        """Compute `X @ weights`, skipping zero weights, since the L1 penalty zeroes most."""
        sums = np.zeros(self.texts)
        for start, end in self.blocks:
            if len(active_columns := start + np.flatnonzero(weights[start:end])):
                sizes = self.sizes[active_columns]
                entries = concat_ranges(self.offsets[active_columns], sizes)
                products = (
                    np.repeat(weights[active_columns], sizes) * self.amounts[entries]
                )
                np.add.at(sums, self.rows[entries], products)
        return sums

    def sum_by_term(self, errors: np.ndarray) -> np.ndarray:
        """Compute `X.T @ errors`, where `errors` has one value per text."""
        sums = np.empty(len(self.sizes))
        for start, end in self.blocks:
            entries = slice(self.offsets[start], self.offsets[end])
            products = errors.take(self.rows[entries])
            products *= self.amounts[entries]
            sums[start:end] = np.add.reduceat(
                products, self.offsets[start:end] - entries.start
            )
        return sums


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
