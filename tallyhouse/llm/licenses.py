"""Detect license notices with an exact set-similarity join, using only DataFrame functions.

Tokens are word bigrams, so that word order matters as well as vocabulary. Documents are split
into overlapping blocks, such that any passage of up to twice the longest template fits entirely
in one block. Blocks and templates are joined as in PPJoin (Xiao et al., WWW 2008): tokens are
ordered by corpus frequency, and prefix, length and positional filters prune pairs that cannot
reach the threshold. None of the filters introduces false negatives.

Tokens that appear in no template cannot contribute to containment. They are filtered out during
the scan, so only a small fraction of the corpus is shuffled.
"""

import math
import re
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.license_texts import PHRASES, TEMPLATES
from tallyhouse.llm.rows import ascii_lower, document_key, evaluate_once, text_or_empty
from tallyhouse.operators.joins import attach
from tallyhouse.scratch import materialize, scratch_tables
from tallyhouse.sources.literals import create_small_df

# Matches runs of digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the licenses named or quoted in each row of `docs`, one output row per input row.

    `phrases` and `templates` map texts of at least two words to labels. Matching ignores ASCII
    case and treats ASCII punctuation as whitespace. `n_base` is the number of phrase matches,
    `first_word` and `last_word` are their first and last start positions, and `base_labels` are
    their labels. `labels` also includes templates whose containment in some block is at least
    `threshold`, and `score` is the highest such containment. Labels are distinct, sorted and
    comma-separated.

    Rows with no match, including null and empty texts, have empty labels, null positions and a
    score of 0. Duplicate rows get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    if any(not _word_bigrams(text) for text in (*phrases, *templates)):
        raise ValueError("phrases and templates need at least two words")
    vocabulary = sorted(
        {token for text in (*phrases, *templates) for token in _word_bigrams(text)}
    )
    with scratch_tables(docs.sparkSession) as store:
        scanned_docs = store(_scan(docs, vocabulary, phrases))
        template_matches = (
            _matching_blocks(scanned_docs, templates, threshold)
            .groupBy("key")
            .agg(
                collect_set("label").alias("quoted"),
                F.max("containment").alias("score"),
            )
        )
        phrase_starts = col("named.start")
        phrase_labels = col("named.label")
        return materialize(
            attach(scanned_docs, template_matches, "key").select(
                "key.doc_id",
                col("n_words").cast("long"),
                size("named").cast("long").alias("n_base"),
                array_min(phrase_starts).cast("long").alias("first_word"),
                array_max(phrase_starts).cast("long").alias("last_word"),
                _join_distinct_labels(phrase_labels).alias("base_labels"),
                _join_distinct_labels(
                    concat(phrase_labels, coalesce("quoted", array()))
                ).alias("labels"),
                coalesce("score", lit(0.0)).alias("score"),
            )
        )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _word_bigrams(text: str) -> list[str]:
    return [" ".join(pair) for pair in pairwise(_split_words(text))]


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _scan(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Return `n_words`, vocabulary tokens (`known`) and phrase matches (`named`) per document.

    Each token and phrase match includes its start position.
    """
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def extract_matches(words: Column) -> Column:
        def token_at(start: Column) -> Column:
            return concat(get(words, start), lit(" "), get(words, start + 1))

        def phrases_at(start: Column) -> Column:
            matches = [
                when(
                    F.slice(words, start + 1, len(_split_words(phrase)))
                    == lit(_split_words(phrase)),
                    struct(start, lit(label)),
                )
                for phrase, label in phrases.items()
            ]
            return array_compact(
                array(*matches).cast("array<struct<start:int,label:string>>")
            )

        def build_result(starts: Column) -> Column:
            tokens = transform(
                starts, lambda i: struct(i.alias("start"), token_at(i).alias("token"))
            )
            phrase_matches = flatten(transform(starts, phrases_at))
            return struct(
                size(words).alias("n_words"),
                tokens.alias("known"),
                phrase_matches.alias("named"),
            )

        def is_in_vocabulary(start: Column) -> Column:
            return get(words, start).isin(first_words) & token_at(start).isin(
                vocabulary
            )

        return evaluate_once(
            F.filter(sequence(lit(0), size(words)), is_in_vocabulary), build_result
        )

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    return docs.select(document_key(), inline(transform(array(words), extract_matches)))


def _matching_blocks(
    scanned_docs: DataFrame, templates: Mapping[str, str], threshold: float
) -> DataFrame:
    """Return every (block, template) pair with a `containment` of at least `threshold`."""
    min_ratio = Fraction(threshold).limit_denominator(10**6)
    template_rows = [
        (
            template_id,
            label,
            math.ceil(min_ratio * len(set(_word_bigrams(text)))),
            token,
        )
        for template_id, (text, label) in enumerate(templates.items())
        for token in set(_word_bigrams(text))
    ]
    schema = "template int, label string, needed int, token string"
    template_tokens = create_small_df(scanned_docs.sparkSession, template_rows, schema)
    corpus_tokens = scanned_docs.select("key", inline("known"))

    # Ranks and prefixes have at most one row per template token, which bounds the broadcast size.
    ranks = broadcast(
        template_tokens.select("token")
        .distinct()
        .join(corpus_tokens.groupBy("token").count(), "token", "left")
        .select(
            "token", row_number().over(Window.orderBy("count", "token")).alias("rank")
        )
    )
    sorted_ranks = sort_array(collect_set("rank"))
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    prefixes = (
        template_tokens.join(ranks, "token")
        .groupBy("template", "label", "needed")
        .agg(sorted_ranks.alias("wanted"))
        .select("*", posexplode(prefix).alias("wanted_at", "rank"))
    )

    stride = 2 * max((len(_split_words(text)) for text in templates), default=1)
    block_id = floor(col("start") / stride)
    blocks = (
        corpus_tokens.join(ranks, "token")
        .select("key", "rank", explode(array(block_id - 1, block_id)).alias("block"))
        .groupBy("key", "block")
        .agg(sorted_ranks.alias("held"))
        .select("*", posexplode("held").alias("held_at", "rank"))
    )

    length_filter = size("held") >= col("needed")
    # Positional filter: a true match passes at its rarest shared token, as no overlap precedes it.
    max_overlap = least(
        size("held") - col("held_at"), size("wanted") - col("wanted_at")
    )
    overlap = size(array_intersect("wanted", "held"))
    return (
        blocks.join(broadcast(prefixes), "rank")
        .filter(
            length_filter & (max_overlap >= col("needed")) & (overlap >= col("needed"))
        )
        .select(
            "key", "block", "label", (overlap / size("wanted")).alias("containment")
        )
    )
