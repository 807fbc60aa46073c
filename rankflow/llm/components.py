"""Connected components of an edge list by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.corpus import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges`` (columns ``a``, ``b``) but the roots.

    ``root`` is the smallest node of the component.  Each round is two
    aggregations and two joins over at most the edges of the round before, and is
    written to the shared folder; the number of rounds grows with the logarithm of the longest
    chain.  Only a count and a checksum reach the Spark driver.  No edges give no rows;
    repeated edges and self-loops change nothing; edges with a null end are ignored.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "links")
