"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import attach
from tallyhouse.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked `node` in a two-column edge list to `root`, its component's smallest node."""
    endpoints = links.dropna().select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    edges = materialize(endpoints.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    leaves = edges.select(col("high").alias("node"), col("low").alias("root"))
    return leaves.union(edges.select("low").distinct().select("low", "low"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's minimum neighbour, if smaller."""
    parents = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    rewired = attach(edges, parents, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        attach(edges, _get_min_neighbours(edges), "high", how="inner")
        .select(node.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("high")
    )
    return degrees.filter((col("high") == 1) & (col("edges") > 1)).isEmpty()
