"""Connected components of a large sparse graph, as rounds of DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.llm.common import kept


def _point_at_least(edges: DataFrame) -> DataFrame:
    """For edges (u, v): the smallest of u and its neighbours, given to each neighbour and to u."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    to_neighbours = edges.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return to_neighbours.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b) between ids of any ordered type: each node with the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Long chains
    shrink by a constant factor a round.  Edges stay distributed; a node with
    very many neighbours is combined before the shuffle and its join can be
    split.  Each round is written to the checkpoint folder.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = both.join(both.groupBy("u").agg(F.min("v").alias("m")), "u").where("v > u")
        large = large.select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        small = _point_at_least(large).where("a <> b").distinct()
        edges = kept(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))
