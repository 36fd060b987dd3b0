"""Connected components of a graph of any size, by alternating star contractions
(Kiveris et al., Connected Components in MapReduce and Beyond, 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridjobs.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of `edges` (a, b); the component is its
    smallest node. Repeated edges, loops and both directions are allowed."""
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _are_stars(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger node has one neighbour, which has no smaller one itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.where("up > 1 or up = 1 and down > 0").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest of all its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
            .union(least.select("a", F.col("least").alias("b"))).distinct())
