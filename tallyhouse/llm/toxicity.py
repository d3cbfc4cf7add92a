"""Train a classifier chain on labelled documents and use it to score or drop toxic documents.

Training uses a bounded sample of the labelled rows. Scoring reads the full text of every document
and requires no shuffle.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    element_at,
    lit,
    pmod,
    transform,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    HashIndex,
    to_list_array,
    flatten_lists,
    offsets_to_segment_ids,
    iter_text_blocks,
)
from tallyhouse.llm.chain import (
    NUM_DENSE_FEATURES,
    ClassifierChain,
    Features,
    g_statistic,
    extract_features,
    smoothed_rate,
    hash_terms,
)
from tallyhouse.llm.rows import valid_utf8_text
from tallyhouse.llm.shingles import split_normalised_words, sorted_distinct
from tallyhouse.scratch import Materializer, scratch_tables

_ENCODED_SCHEMA = "terms array<int>, amounts array<float>, dense array<double>, labels array<double>, fold long"


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return the `text` and labels of up to `max_examples` labelled documents, sampled by id hash.

    `labels_df` has `doc_id` and label columns containing 0, 1 or null. Duplicate ids are resolved
    by taking the maximum of each label and of the text. Null ids are excluded.
    """
    label_cols = [name for name in labels_df.columns if name not in ("doc_id", "text")]
    sampled_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
        .join(docs_df.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", *label_cols)
        .agg(F.max("text").alias("text"))
    )


def fit_chain(
    examples_df: DataFrame,
    categories: Sequence[str],
    num_folds: int = 4,
    min_g_statistic: float = 12.0,
) -> ClassifierChain:
    """Fit a classifier chain that predicts the label columns in `categories`, in order.

    `examples_df` is the output of `sample_labelled_documents`. A null label excludes the example
    from that category's classifier only. Duplicate texts are assigned to the same fold. Each
    classifier uses every term whose G statistic for its category is at least `min_g_statistic`,
    with no cap on the term count. A classifier with no positive examples predicts no positives.
    """
    label_array = array(*(col(name).cast("int").cast("double") for name in categories))
    training_df = examples_df.select(
        valid_utf8_text().alias("text"),
        transform(label_array, lambda label: coalesce(label, lit(np.nan))).alias(
            "labels"
        ),
        pmod(xxhash64("text"), lit(num_folds)).alias("fold"),
    )
    with scratch_tables(examples_df.sparkSession) as store:
        training_df = store(training_df)
        # Use a lower threshold, since each fold reselects features without its held-out examples.
        vocabulary = _select_vocabulary(
            training_df, len(categories), min_g_statistic * 2 / 3, store
        )
        encoded = training_df.mapInArrow(
            partial(_encode_features, vocabulary=vocabulary), _ENCODED_SCHEMA
        ).toArrow()

    terms, offsets = flatten_lists(encoded["terms"])
    dense = flatten_lists(encoded["dense"])[0].reshape(-1, NUM_DENSE_FEATURES)
    term_values = flatten_lists(encoded["amounts"])[0]
    features = Features(
        offsets_to_segment_ids(offsets), terms, term_values, dense, len(vocabulary.keys)
    )
    labels = flatten_lists(encoded["labels"])[0].reshape(-1, len(categories))
    fold_ids = encoded["fold"].to_numpy()
    mapper = partial(_map_in_tasks, examples_df.sparkSession)
    return ClassifierChain.fit(
        categories, vocabulary, features, labels, fold_ids, min_g_statistic, mapper
    )


def score_toxicity(
    docs_df: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `is_toxic` and one `<category>_probability` per category for each row.

    A document is toxic if the last classifier's probability is at least `threshold`. Null texts
    and texts with no words get zero probabilities. Duplicate rows get identical results.
    """
    scored_df = docs_df.select("doc_id", _predict_probabilities(chain).alias("chances"))
    probabilities = [col("chances")[i] for i in range(len(chain.categories))]
    category_probabilities = zip(chain.categories, probabilities, strict=True)
    return scored_df.select(
        "doc_id",
        (probabilities[-1] >= threshold).alias("is_toxic"),
        *(
            probability.alias(f"{name}_probability")
            for name, probability in category_probabilities
        ),
    )


def drop_toxic(
    docs_df: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag as toxic, keeping all columns."""
    return docs_df.filter(element_at(_predict_probabilities(chain), -1) < threshold)


def _predict_probabilities(chain: ClassifierChain) -> Column:
    @arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        return to_list_array(chain.predict(texts))

    return predict(valid_utf8_text())


def _map_in_tasks(spark: SparkSession, function: Callable, values: Sequence) -> list:
    """Apply `function` to each value in a separate Spark task.

    The pickled closure is compressed before broadcast, since every executor keeps a copy on disk.
    """
    broadcast_fn = spark.sparkContext.broadcast(
        zlib.compress(cloudpickle.dumps(function), 1)
    )
    try:
        values_rdd = spark.sparkContext.parallelize(values, max(len(values), 1))
        return values_rdd.map(
            lambda value: cloudpickle.loads(zlib.decompress(broadcast_fn.value))(value)
        ).collect()
    finally:
        broadcast_fn.destroy()


def _select_vocabulary(
    training_df: DataFrame,
    num_categories: int,
    min_g_statistic: float,
    store: Materializer,
) -> HashIndex:
    """Select terms whose G statistic over all examples meets the threshold for any category."""
    labels = flatten_lists(training_df.select("labels").toArrow()["labels"])[0].reshape(
        -1, num_categories
    )
    base_rates = smoothed_rate(
        np.nansum(labels, axis=0), (~np.isnan(labels)).sum(axis=0)
    )
    count_cols = [
        f"{prefix}_{i}" for prefix in ("hits", "texts") for i in range(num_categories)
    ]

    def filter_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positive_counts, doc_counts = np.hsplit(
                np.column_stack(batch.select(count_cols).columns), 2
            )
            is_informative = (
                g_statistic(positive_counts, doc_counts, base_rates) >= min_g_statistic
            ).any(axis=1)
            yield batch.select(["term"]).filter(is_informative)

    schema = ", ".join(f"{name} long" for name in ["term", *count_cols])
    terms_df = store(
        training_df.mapInArrow(partial(_count_terms, names=count_cols), schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .mapInArrow(filter_terms, "term long")
    )
    return HashIndex(terms_df.toArrow()["term"].to_numpy().view(np.uint64))


def _count_terms(
    batches: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count the positive and the labelled examples containing each term, per batch and category."""
    for batch in batches:
        terms, label_flags = [], []
        for block in iter_text_blocks([batch]):
            words = split_normalised_words(block["text"])
            hashes = hash_terms(words)
            doc_terms, offsets = sorted_distinct(
                hashes.ravel(), words.offsets * hashes.shape[1]
            )
            labels = flatten_lists(block["labels"])[0].reshape(len(block), -1)
            terms.append(doc_terms)
            label_flags.append(
                np.hstack([labels > 0, ~np.isnan(labels)])[
                    offsets_to_segment_ids(offsets)
                ]
            )
        distinct_terms, term_ids = np.unique(np.concatenate(terms), return_inverse=True)
        counts = [
            np.bincount(term_ids, flags).astype(np.int64)
            for flags in np.vstack(label_flags).T
        ]
        yield pa.record_batch(
            [distinct_terms.view(np.int64), *counts], ["term", *names]
        )


def _encode_features(
    batches: Iterable[pa.RecordBatch], vocabulary: HashIndex
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        features = extract_features(block["text"], vocabulary)
        offsets = np.searchsorted(features.rows, np.arange(len(block) + 1))
        yield pa.record_batch(
            {
                "terms": to_list_array(features.terms.astype(np.int32), offsets),
                "amounts": to_list_array(features.amounts.astype(np.float32), offsets),
                "dense": to_list_array(features.dense),
                "labels": block["labels"],
                "fold": block["fold"],
            }
        )
