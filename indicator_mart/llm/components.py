"""Connected components of an edge table, by alternating star contraction.

Each round hangs every node's neighbours on its smallest one, first the larger
neighbours, then the smaller ones, until every component is a star around its
smallest node.  The number of rounds grows with the logarithm of the longest
chain.  Neighbourhoods are only ever reduced to their minimum and joined back,
never gathered, so a node with very many links is no single task: Spark
aggregates before the shuffle and splits the skewed side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.session import materialise


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on each node's minimum: the larger neighbours, or the smaller ones and the node."""
    links = links.select("node", "other")
    if larger:
        links = links.union(links.select("other", "node"))
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    hung = links.join(least, "node")
    if larger:
        return hung.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    moved = hung.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.where(F.col("node") != F.col("other")).union(least.select("node", F.col("least").alias("other")))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    Edges have no direction; nulls, loops and repeated edges add nothing.  Nodes
    may be of any type that Spark orders.  Without edges the result is empty.
    """
    links = (edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .distinct())
    links, seen = materialise(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if not state[0] or state == seen:
            break
        seen = state
        links = materialise(_stars(_stars(links, True).distinct(), False).distinct())
    centres = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(centres)
