"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentinel.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of an edge table (a, b).

    Alternating star contraction: each node first hands its larger
    neighbours to its smallest one, then its smaller ones, until every component is a star
    around its smallest node.  Both steps are a grouped minimum and a join, so
    a node with very many neighbours is never gathered; the number of rounds grows with
    the logarithm of the longest chain.  Each round is a table of its own, and only row counts and sums reach the driver.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "component_edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = staged(small.filter("a != b").distinct(), "component_edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
