"""Connected components of an undirected graph, by stars that grow and shrink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.store import stored


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of the edges ``a, b``; a component is named by its smallest node.

    In each round every node's neighbours are hung on the smallest of them,
    first the larger ones, then the smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest path, and a
    node with very many neighbours is only ever a key of sums and joins.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "edges")
    before = None
    while (state := _digest(now)) != before:
        before = state
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        now = stored(small, "edges")
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(now.select("b", "b")).distinct())
