"""Recommend products that customers haven't bought yet.

Products are ranked by buyer count within each group of related products, and within a global
group covering the whole catalog. The `shelf` column identifies the group. A product's score is
its share of the group's purchases times the customer's affinity for that group. A customer's best
candidates are therefore near the top of the few groups they have bought from, which avoids
scoring any customer against the whole catalog.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.times import is_before
from tallyhouse.operators.facts import filter_known_category
from tallyhouse.operators.filters import filter_not_null
from tallyhouse.operators.joins import attach
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.scratch import materialize
from tallyhouse.session import get_num_partitions

_WHOLE_CATALOG = "all"
# Group rankings are split into buckets that double in size, starting with this many products.
_FIRST_RANK_BUCKET_SIZE = 16
# Target number of candidates generated or ranked per task. Affects memory only, never results.
OFFERS_PER_TASK = 500_000
# Search grid for the whole-catalog affinity. The last value ranks by popularity alone.
PRIORS = (1.0, 3.0, 10.0, 30.0, 100.0, 1e9)
VALIDATION_PERIOD = timedelta(days=180)


def purchases_before(summary: DataFrame, items: DataFrame, cutoff: date) -> DataFrame:
    """Materialize each customer's first purchase per product in delivered orders before `cutoff`."""
    orders = summary.filter(col("is_delivered") & is_before("purchased_at", cutoff))
    customer_orders = filter_not_null(orders, "customer_id").select(
        "order_id", "customer_id", "purchased_at"
    )
    purchases = attach(
        filter_not_null(items, "product_id"), customer_orders, "order_id", how="inner"
    )
    first_purchased_at = F.min("purchased_at").alias("purchased_at")
    return materialize(
        purchases.groupBy("customer_id", "product_id").agg(first_purchased_at)
    )


def category_groups(catalog: DataFrame) -> DataFrame:
    """Return (product_id, group) rows that group products by their known category."""
    return (
        filter_known_category(catalog)
        .select("product_id", col("category_en").alias("group"))
        .distinct()
    )


def recommend_with_tuned_prior(
    purchases: DataFrame, cutoff: date, group: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `recommend` with the groups from `group(purchases)` and the best-performing prior.

    Priors are evaluated on the last `VALIDATION_PERIOD` before `cutoff`, using groups built from
    earlier purchases only.
    """
    is_training = is_before("purchased_at", cutoff - VALIDATION_PERIOD)
    training = purchases.filter(is_training)
    validation = purchases.filter(~is_training)
    repeat_customer_purchases = training.join(validation, "customer_id", "semi")
    hits = dict(
        _rank_products(
            repeat_customer_purchases,
            _build_group_rankings(training, group(training)),
            PRIORS,
        )
        .join(validation, ["customer_id", "product_id"], "semi")
        .groupBy("prior")
        .agg(count_distinct("customer_id"))
        .collect()
    )
    best_prior = max(PRIORS, key=lambda prior: (hits.get(prior, 0), prior))
    return recommend(purchases, group(purchases), prior=best_prior)


def recommend(
    purchases: DataFrame,
    groups: DataFrame,
    top_k: int = 10,
    exclude_top_n: int = 10,
    prior: float = 30,
) -> DataFrame:
    """Return each customer's `top_k` unpurchased products, skipping `exclude_top_n` bestsellers.

    A customer's affinity for a group is the number of its products they have bought. Their
    affinity for the whole catalog is `prior`, so higher values favour global popularity.
    """
    return _rank_products(
        purchases,
        _build_group_rankings(purchases, groups, exclude_top_n),
        [prior],
        top_k,
    ).drop("prior")


def _rank_products(
    purchases: DataFrame, rankings: DataFrame, priors: Sequence[float], top_k: int = 10
) -> DataFrame:
    """Return the `top_k` products for each customer in `purchases` and each value in `priors`."""
    rankings = materialize(rankings)
    # Over-fetch by the number of owned products so enough candidates remain after excluding them.
    customer_groups = materialize(
        _count_owned_per_group(purchases, rankings).withColumn(
            "depth", col("owned") + top_k
        )
    )
    num_candidates = customer_groups.agg(zeroifnull(F.sum("depth"))).first()[0]
    candidate_partitions, ranking_partitions = (
        get_num_partitions(customer_groups.sparkSession, num_rows, OFFERS_PER_TASK)
        for num_rows in (num_candidates, num_candidates * len(priors))
    )
    owned = purchases.select(
        "customer_id", "product_id", lit(True).alias("is_own")
    ).dropna()
    score = greatest(col("prior") * col("general"), "personal")
    rank_window = Window.partitionBy("prior", "customer_id").orderBy(
        score.desc(), "product_id"
    )
    return (
        _generate_candidates(customer_groups, rankings, candidate_partitions)
        .unionByName(owned, allowMissingColumns=True)
        .repartition(ranking_partitions, "customer_id")
        .groupBy("customer_id", "product_id")
        .agg(*(F.max(name).alias(name) for name in ("general", "personal", "is_own")))
        .filter(isnull("is_own"))
        .withColumn("prior", explode(lit(list(priors))))
        .withColumn("rec_rank", row_number().over(rank_window))
        .filter(col("rec_rank") <= top_k)
        .select("prior", "customer_id", "rec_rank", "product_id")
    )


def _generate_candidates(
    customer_groups: DataFrame, rankings: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the top `depth` products per customer and group, with a `general` or `personal` score.

    The join is skewed because all customers match the top ranks of the same few groups. Hot rank
    buckets are therefore salted by customer, and their products are replicated for each salt.
    """
    bucket_keys = ["shelf", "section"]
    customer_groups = customer_groups.withColumn(
        "section", explode(sequence(lit(0), _rank_bucket(col("depth"))))
    )
    estimated_rows = least("depth", _FIRST_RANK_BUCKET_SIZE * F.pow(2, "section"))
    salt_counts = customer_groups.groupBy(bucket_keys).agg(
        ceil(F.sum(estimated_rows) / OFFERS_PER_TASK).alias("lanes")
    )
    # Each hot bucket fills a task, so the broadcast size is bounded by the number of tasks.
    hot_buckets = broadcast(materialize(salt_counts.filter(col("lanes") > 1)))
    num_salts = coalesce("lanes", lit(1))
    salted = customer_groups.join(hot_buckets, bucket_keys, "left").withColumn(
        "lane", pmod(xxhash64("customer_id"), num_salts)
    )
    replicated = (
        rankings.withColumn("section", _rank_bucket(col("place")))
        .join(hot_buckets, bucket_keys, "left")
        .withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    )
    join_keys = [*bucket_keys, "lane"]
    salted, replicated = (
        df.drop("lanes").repartition(num_partitions, *join_keys)
        for df in (salted, replicated)
    )
    is_global = col("shelf") == _WHOLE_CATALOG
    purchase_share = col("appeal")
    return (
        salted.join(replicated, join_keys)
        .filter(col("place") <= col("depth"))
        .select(
            "customer_id",
            "product_id",
            when(is_global, purchase_share).alias("general"),
            when(~is_global, col("owned") * purchase_share).alias("personal"),
        )
    )


def _build_group_rankings(
    purchases: DataFrame, groups: DataFrame, exclude_top_n: int = 10
) -> DataFrame:
    """Return each candidate's rank (`place`) and share of purchases (`appeal`) in its groups."""
    popularity = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    popularity_order = [desc("buyers"), "product_id"]
    candidates = popularity.join(
        popularity.orderBy(popularity_order).limit(exclude_top_n), "product_id", "anti"
    )
    group_candidates = candidates.join(groups, "product_id").select(
        *candidates.columns, concat(lit("group "), "group").alias("shelf")
    )
    memberships = group_candidates.union(
        candidates.withColumn("shelf", lit(_WHOLE_CATALOG))
    )
    memberships = memberships.withColumn("products", lit(1))
    return with_running_sums(
        memberships, ["shelf"], popularity_order, ["products", "buyers"]
    ).select(
        "shelf",
        "product_id",
        col("running_products").alias("place"),
        (col("buyers") / col("total_buyers")).alias("appeal"),
    )


def _count_owned_per_group(purchases: DataFrame, rankings: DataFrame) -> DataFrame:
    """Count owned products per customer and group, always including the whole-catalog group."""
    owned = purchases.join(rankings, "product_id").select(
        "customer_id", "shelf", "product_id"
    )
    global_rows = purchases.select("customer_id", lit(_WHOLE_CATALOG), lit(None))
    customer_groups = owned.union(global_rows).groupBy("customer_id", "shelf")
    return customer_groups.agg(count("product_id").alias("owned"))


def _rank_bucket(rank: Column) -> Column:
    return floor(log2(ceil(rank / _FIRST_RANK_BUCKET_SIZE)))
