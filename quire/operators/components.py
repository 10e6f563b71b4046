"""Connected components of an edge table, in Spark, by alternating star steps.

A large-star step links every larger neighbour of a node to the smallest node
around it; a small-star step does the same for the smaller ones.  The edges
end as stars around each component's smallest node after a logarithmic number
of steps.  Every step is a partial aggregate and a join, so a node that holds
a large share of the edges is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (a > b); the result again has a > b and no repeats."""
    around = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        around = around.union(edges.select("b", "a"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = around.join(least, "u")
    if large:
        out = linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    return out.where("a > b").distinct()


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node on an edge (a, b); the component is its smallest node.

    Self-links add nothing; an empty edge table gives an empty result.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), job), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        edges = stored(_star(_star(edges, True), False), job)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
