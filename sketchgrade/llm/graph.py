"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrade.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-loops do not matter.  Returns ``node, component``.
    An empty edge table gives an empty result.

    Alternates two rewirings that keep components intact: every node's larger
    neighbours move to its smallest one, then its smaller neighbours do.  Both
    are aggregates and joins on the edge table; the number of rounds grows
    with the logarithm of the component size.  Each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = moved.union(least).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
