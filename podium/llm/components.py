"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.shared import settled


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node among it and its neighbours."""
    near = edges.union(edges.select("b", "a"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).withColumnRenamed("a", "of")
    return near.filter("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "of")
    tied = edges.join(least, F.col("a") == F.col("of"))
    return tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b`` bigint); ``root`` is the component's smallest node.

    Steps grow with the logarithm of the component sizes, and no step gathers a component.
    """
    both = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone = both.filter("a = b")
    edges, before = both.filter("a > b"), None
    while True:
        sign = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sign == before:
            break
        before = sign
        edges = settled(_small_star(_large_star(edges)).filter("a > b").distinct())
    rooted = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = edges.select("b", "b").union(alone.join(edges, alone["a"] == edges["a"], "left_anti"))
    return rooted.union(roots.distinct())
