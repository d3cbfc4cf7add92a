"""Queries that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tallyhouse.llm import contamination, embeddings, licenses, mixing, toxicity, urls
from tallyhouse.llm.chain import ClassifierChain
from tallyhouse.llm.lines import deduplicate_lines
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.rows import text_or_empty
from tallyhouse.operators.joins import attach

# Weight schedules from the start of training to the end, with mean weights of 5, 2 and 1.
CURRICULUM = ((7, 5, 3), (2, 2), (0.5, 0.5, 2.5))
WORD_BUDGET = 1.5

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)

# Common English insults. Used only to derive the insult label for toxic training examples.
_INSULT = r"(?i)\b(?:clown|fool|idiot|imbecile|jerk|loser|moron|scum|stupid)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain for spam, insult and toxic from the `quality` and `toxic` labels."""
    examples = toxicity.sample_labelled_documents(
        docs, labels.select("doc_id", "quality", "toxic")
    )
    categories = {
        "spam": col("quality") == 0,
        "insult": (col("toxic") == 1) & col("text").rlike(_INSULT),
        "toxic": col("toxic") == 1,
    }
    return toxicity.fit_chain(examples.withColumns(categories), list(categories))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated substrings of 400 bytes or more.

    Also counts passages of over 50 words shared with another document, regardless of byte length.
    """
    docs = read_table(spark, data_dir, "documents")
    cleaned = remove_repeats(docs, min_bytes=400, shared_words=51)
    n_bytes = octet_length(text_or_empty()).cast("long")
    n_shared_words = aggregate(
        "shared_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (size("shared_spans") > 0).alias("has_shared_passage"),
        n_shared_words.cast("long").alias("n_shared_words"),
        size("shared_spans").cast("long").alias("n_shared_spans"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first training step."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_schedules_round_robin(docs, CURRICULUM), WORD_BUDGET
    )
    first_steps = (
        mixing.training_order(plan)
        .groupBy("doc_id")
        .agg(F.min("step").alias("first_step"))
    )
    return attach(plan, first_steps, "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_step"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam, insult and toxicity probabilities."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, fit_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or its host's links."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity of 0.93."""
    return embeddings.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.find_leaks(docs, items).select(
        "doc_id",
        "contaminated",
        "containment",
        size("item_ids").cast("long").alias("n_items"),
        array_join(col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after keeping each shared line only in its first document."""
    cleaned = deduplicate_lines(read_table(spark, data_dir, "documents"), counted=True)
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
