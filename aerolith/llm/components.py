"""Connected components of a graph given as pairs of integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.common import written


def _smallest_neighbour(pairs: DataFrame, name: str) -> DataFrame:
    """The smallest of each node ``u`` and its neighbours ``v``; map-side minima keep a hub's rows apart."""
    return written(pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), name)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node that can be reached) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Links turn
    into stars in a number of rounds that grows with the logarithm of the graph.
    Self-links, NULL ends and repeated links are allowed; self-links and NULLs add nothing.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                    "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_smallest_neighbour(both, "large"), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = written(large.where("u <> v"), "large-links")
        smallest = _smallest_neighbour(large, "small")
        small = (large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        edges = written(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
