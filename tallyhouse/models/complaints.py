"""Find recurring themes in the comments of low-scoring reviews.

Words that almost always co-occur form a *topic*, such as "nobody picks phone". Topics with
similar co-occurrence contexts form a *theme*. Both are connected components of graphs that Spark
builds from all words of all comments, so neither their number nor their size is fixed, and rare
complaints are detected as well as common ones.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    when,
)

from tallyhouse.functions.text import marker_to_null
from tallyhouse.operators.cleaning import UNKNOWN_CATEGORY, clean_orders, has_poor_score
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import attach
from tallyhouse.operators.rollups import get_min_per_key
from tallyhouse.scratch import materialize

OTHER_THEME = 0

# Pairs are generated in tiles of this many items per side, to split long comments across tasks.
_TILE_ITEMS = 256
# Pairs that co-occur in fewer comments than this are treated as noise.
_MIN_COOCCURRENCES = 3
# Two words share a topic if they co-occur in at least this fraction of each word's comments.
_COLLOCATION_THRESHOLD = 0.8
# Minimum cosine similarity between two topics' context vectors to merge them into a theme. It
# exceeds sqrt(0.5), so a word like "wrong" shared by two unrelated themes cannot link them.
_CONTEXT_SIMILARITY_THRESHOLD = 0.78
# A topic's context keeps only topics with at least this share of its above-chance co-occurrences.
_CONTEXT_RELEVANCE_THRESHOLD = 0.01
_TOPICS_IN_NAME = 3
_WORDS_IN_NAME = 8


def complaint_themes(
    reviews: DataFrame, orders: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each topic's complaint count and share per product category and purchase month.

    A complaint about an order with several categories is split equally among them, so
    `complaints` sums to the number of complaints. The month is null for an unknown order.
    """
    theme_cols = ["theme", "theme_words", "topic"]
    per_order = materialize(
        classify_complaints(reviews).groupBy("order_id", *theme_cols).count()
    )
    complaint_orders = clean_orders(attach(orders, per_order, "order_id", how="semi"))
    categories = (
        attach(items, per_order, "order_id", how="semi")
        .join(catalog, "product_id")
        .groupBy("order_id")
        .agg(collect_set("category_en").alias("categories"))
    )
    weighted_count = col("count") / coalesce(array_size("categories"), lit(1))
    category_month_window = Window.partitionBy("category", "order_yearmonth")
    return (
        per_order.join(
            get_min_per_key(complaint_orders, "order_id", "order_yearmonth"),
            "order_id",
            "left",
        )
        .join(categories, "order_id", "left")
        .withColumn("category", explode_outer("categories"))
        .fillna({"category": UNKNOWN_CATEGORY})
        .groupBy(*theme_cols, "category", "order_yearmonth")
        .agg(F.sum(weighted_count).alias("complaints"))
        .withColumn(
            "theme_share",
            col("complaints") / F.sum("complaints").over(category_month_window),
        )
    )


def classify_complaints(reviews: DataFrame, language: str = "english") -> DataFrame:
    """Assign a theme ID, theme name and topic to each distinct low-scoring review with a comment.

    A comment gets the theme with the highest weighted word count. The weight is how often the
    theme is the only one in a comment, which discounts generic phrases. Themes are numbered
    from 1 by size, and comments with no theme get `OTHER_THEME`.
    """
    text = marker_to_null(col("review_comment_message"))
    words = regexp_extract_all(lower("text"), lit(r"\p{L}{3,}"), 0)
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords(language))), " "
    )
    complaints = materialize(
        reviews.filter(has_poor_score() & text.isNotNull())
        .select("review_id", "order_id", text.alias("text"))
        .distinct()
        .select("review_id", "order_id", array_except(words, stop_words).alias("items"))
        .withColumn("comment", monotonically_increasing_id())
    )
    mentions = materialize(
        _drop_subsumed_words(materialize(_find_topic_mentions(complaints)))
    )
    theme_mentions = materialize(
        attach(
            mentions,
            _group_topics_into_themes(mentions, complaints.count()),
            "topic",
            how="inner",
        )
    )

    top_topic = max_by("topic", struct("words", -col("place"))).alias("topic")
    comment_themes = (
        theme_mentions.groupBy("comment", "theme_words")
        .agg(F.sum("words").alias("words"), top_topic)
        .withColumn("alone", count("*").over(Window.partitionBy("comment")) == 1)
    )
    theme_stats = comment_themes.groupBy("theme_words").agg(
        avg(col("alone").cast("int")).alias("independence"),
        row_number()
        .over(Window.orderBy(count_if("alone").desc(), "theme_words"))
        .alias("theme"),
    )
    scored_theme = struct(
        col("words") * col("independence"), "theme", "theme_words", "topic"
    )
    candidates_by_comment = attach(comment_themes, theme_stats, "theme_words").groupBy(
        "comment"
    )
    return (
        complaints.join(
            candidates_by_comment.agg(F.max(scored_theme).alias("best")),
            "comment",
            "left",
        )
        .select("review_id", "order_id", "best.theme", "best.theme_words", "best.topic")
        .fillna({"theme": OTHER_THEME, "theme_words": "other", "topic": "other"})
    )


def _count_cooccurrences(comment_items: DataFrame) -> DataFrame:
    """Count the comments containing each frequent pair (`both`) and item (`one_in`, `other_in`).

    `comment_items` has one row per `comment` and distinct `item`. Items in the same comment
    co-occur regardless of the distance between them.
    """
    item_counts = materialize(
        comment_items.groupBy("item").count().filter(col("count") >= _MIN_COOCCURRENCES)
    )
    itemsets = (
        attach(comment_items, item_counts, "item", how="semi")
        .groupBy("comment")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("comments"))
    )

    def explode_tile_starts(start: Column) -> Column:
        return explode(sequence(start, size("items"), lit(_TILE_ITEMS)))

    tiles = (
        itemsets.withColumn("top", explode_tile_starts(lit(1)))
        .withColumn("left", explode_tile_starts(col("top")))
        .select(
            "comments",
            F.slice("items", col("top"), _TILE_ITEMS).alias("ones"),
            F.slice("items", col("left"), _TILE_ITEMS).alias("others"),
        )
        .repartition(comment_items.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        tiles.select("comments", "others", explode("ones").alias("one"))
        .select("comments", "one", explode("others").alias("other"))
        .filter("one < other")
        .groupBy("one", "other")
        .agg(F.sum("comments").alias("both"))
        .filter(col("both") >= _MIN_COOCCURRENCES)
        .transform(attach, item_counts.toDF("one", "one_in"), "one")
        .transform(attach, item_counts.toDF("other", "other_in"), "other")
    )


def _find_topic_mentions(complaints: DataFrame) -> DataFrame:
    """Return (`comment`, `topic`) rows where the comment has at least half of the topic's words.

    `words` is the number of matched words and `place` is the position of the first one.
    """
    is_collocation = col("both") >= _COLLOCATION_THRESHOLD * greatest(
        "one_in", "other_in"
    )
    words = complaints.select("comment", explode("items").alias("item"))
    components = connected_components(
        _count_cooccurrences(words).filter(is_collocation).select("one", "other")
    )
    occurrences = (
        complaints.select("comment", posexplode("items").alias("place", "node"))
        .transform(attach, components, "node")
        .withColumn("root", coalesce("root", "node"))
    )
    words_by_position = sort_array(collect_list(struct("place", "node")))["node"]
    topic_name = array_join(F.slice(words_by_position, 1, _WORDS_IN_NAME), " ")
    topics = (
        occurrences.groupBy("root", "node")
        .agg(avg("place").alias("place"))
        .groupBy("root")
        .agg(topic_name.alias("topic"), count("*").alias("size"))
    )
    return (
        occurrences.groupBy("comment", "root")
        .agg(count("*").alias("words"), F.min("place").alias("place"))
        .transform(attach, topics, "root")
        .filter(2 * col("words") >= col("size"))
        .drop("root")
    )


def _count_topic_cooccurrences(mentions: DataFrame) -> DataFrame:
    return _count_cooccurrences(mentions.select("comment", col("topic").alias("item")))


def _drop_subsumed_words(mentions: DataFrame) -> DataFrame:
    """Drop single-word topics from comments where they are subsumed by a rarer topic.

    "Courier never rang" and "seller never answered" share "never", so it becomes its own topic.
    If kept, it would dominate their context vectors and separate them from their themes.
    """
    is_first_rarer = col("one_in") < col("other_in")
    subsumptions = (
        _count_topic_cooccurrences(mentions)
        .filter(col("one_in") != col("other_in"))
        .filter(col("both") >= _COLLOCATION_THRESHOLD * least("one_in", "other_in"))
        .select(
            when(is_first_rarer, col("one")).otherwise(col("other")).alias("topic"),
            when(is_first_rarer, col("other")).otherwise(col("one")).alias("needed"),
        )
    )
    subsumed = attach(mentions, subsumptions, "topic", how="inner").select(
        "comment", col("needed").alias("topic"), lit(1).alias("size")
    )
    return mentions.join(subsumed, subsumed.columns, "anti")


def _group_topics_into_themes(mentions: DataFrame, num_comments: int) -> DataFrame:
    """Map each `topic` to its theme's top topics (`theme_words`), dropping single-word themes."""
    excess_count = col("both") - col("one_in") / max(num_comments, 1) * col("other_in")
    edges = (
        _count_topic_cooccurrences(mentions)
        .select(
            expr("stack(2, one, other, other, one) AS (topic, companion)"),
            excess_count.alias("tie"),
        )
        .filter("tie > 0")
        .transform(materialize)
    )
    edge_stats = edges.groupBy("topic").agg(
        F.sum("tie").alias("total"), F.max("tie").alias("closest")
    )
    # Add max-weight self-loops so that topics that co-occur only with each other are similar.
    contexts = materialize(
        edges.union(edge_stats.select("topic", "topic", "closest"))
        .transform(attach, edge_stats, "topic")
        .select(
            "topic",
            "companion",
            (col("tie") / (col("total") + col("closest"))).alias("share"),
        )
        .filter(col("share") >= _CONTEXT_RELEVANCE_THRESHOLD)
    )
    similar_pairs = (
        contexts.select("topic", col("companion").alias("other"))
        .join(contexts, "topic")
        .join(
            contexts.toDF("other", "companion", "other_share"), ["other", "companion"]
        )
        .groupBy("topic", "other")
        .agg(F.round(F.sum(sqrt(col("share") * col("other_share"))), 9).alias("cosine"))
        .filter(col("cosine") >= _CONTEXT_SIMILARITY_THRESHOLD)
    )
    topics = (
        mentions.groupBy("topic", "size")
        .agg(F.sum("words").alias("use"))
        .join(
            connected_components(similar_pairs.drop("cosine")).toDF("topic", "root"),
            "topic",
            "left",
        )
        .withColumn("root", coalesce("root", "topic"))
    )
    phrases_first = [col("size") == 1, desc("use"), "topic"]
    rank = row_number().over(Window.partitionBy("root").orderBy(phrases_first))
    top_topics = sort_array(collect_list(struct("rank", "topic")))["topic"]
    theme_names = (
        topics.withColumn("rank", rank)
        .filter(col("rank") <= _TOPICS_IN_NAME)
        .groupBy("root")
        .agg(
            array_join(top_topics, ", ").alias("theme_words"),
            F.sum("size").alias("words"),
        )
        .filter("words > 1")
    )
    return attach(topics, theme_names, "root", how="inner").select(
        "topic", "theme_words"
    )
