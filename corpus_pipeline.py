"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve the input columns.
Extra columns pass through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallyhouse.llm import contamination, lines, mixing, near_duplicates, toxicity
from tallyhouse.llm.queries import (
    CURRICULUM,
    WORD_BUDGET,
    read_table,
    fit_toxicity_chain,
)
from tallyhouse.llm.rows import (
    NON_WHITESPACE_PATTERN,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.scratch import new_scratch_path, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the labelled documents.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If there are
    no labels, nothing is dropped.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, fit_toxicity_chain(training_docs, labels))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    Documents that lose all their words are dropped; null and empty texts are unchanged. Rows with
    the same id are not deduplicated against each other, and rows with a null id never count as a
    line's first occurrence. `n_chars` is recomputed if present.
    """
    deduplicated = lines.deduplicate_lines(pack_rows(docs, col("doc_id"), col("text")))
    became_empty = text_or_empty("row.text").rlike(
        NON_WHITESPACE_PATTERN
    ) & ~text_or_empty().rlike(NON_WHITESPACE_PATTERN)
    columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "row.n_chars")
    return unpack_rows(deduplicated.filter(~became_empty), **columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8).

    The document with the smallest id is kept, with nulls last. Duplicate rows are kept once, and
    texts without words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or one of its long lines.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    benchmark_items = contamination.with_long_lines(
        read_table(spark, sf_dir, "benchmark")
    )
    return contamination.drop_contaminated(docs, benchmark_items)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, one row per use, with `epoch` and `position`.

    A null source is treated as a separate source, texts without words are excluded, and duplicate
    rows are counted separately. Existing `epoch` and `position` columns are overwritten.
    """
    return mixing.mix_sources(
        docs, mixing.assign_schedules_round_robin(docs, CURRICULUM), WORD_BUDGET
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet.

    Outputs are written to the cluster's shared scratch directory; only the final one is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    output_path = new_scratch_path(spark, "training-mix")
    with scratch_tables(spark) as materialise:
        for _, stage in cleaning_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
