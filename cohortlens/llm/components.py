"""Connected components of a graph held as a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Group linked nodes by alternating star operations.

    ``edges`` has columns ``a`` and ``b`` (long).  Each pass first hangs
    every larger neighbour of a node, then every smaller one, on the
    smallest node known around it; the edges shrink to one star per
    component.  A pass is two aggregations with partial sums and two joins
    on nodes; no task holds a node's neighbours in memory, and the planner
    splits a join's partition that one much-linked node makes too large.
    Each pass is checkpointed, so a lost executor costs one pass at most.

    Returns ``node`` and ``component`` (the smallest node reachable), one
    row for each node that has an edge to another node.  Null ends and
    edges from a node to itself are left out.
    """
    current = edges.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).where("a is not null and b is not null and a <> b").distinct()
    current = cut_lineage(current)
    state = None
    while True:
        both = current.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            current.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        hung = larger.join(least, "hi")
        current = cut_lineage(
            hung.select("hi", F.col("m").alias("lo"))
            .union(hung.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
            .distinct()
        )
        sums = current.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.hash("hi", "lo"))).first()
        if sums == state:
            return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = sums
