"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.store import ensure_checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (every edge has u > v)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For edges (u, v) of integer nodes, return (node, root): the smallest node that each
    node reaches. Nodes that are their own root are left out.

    Edges may repeat, point either way or join a node to itself. The table shrinks to one star per component
    in a number of rounds that grows with the logarithm of the longest chain; every round is
    checkpointed, so a lost executor repeats one round only.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = edges.distinct().checkpoint()
    seen = None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
