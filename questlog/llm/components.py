"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.staging import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has two columns of one type; direction, repeats and loops do not
    matter.  Nodes without an edge to another node are absent from the result.
    Alternates two steps until the edges no longer change: every node links its
    larger neighbours to its smallest one, then its smaller neighbours.  Both
    are a minimum per node and a join, so a node with very many neighbours is
    pre-aggregated and its join is split by adaptive execution.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = scratch.stage(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                        f"{name}-0")
    before, step = None, 0
    while (state := _fingerprint(now)) != before:
        before, step = state, step + 1
        both = now.union(now.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(nearest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        large = scratch.stage(large, f"{name}-{step}-large")
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(nearest).distinct())
        now = scratch.stage(small, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        scratch.drop(f"{name}-{step}-large")
    roots = now.select("v").distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free sums of the edges, to see whether a step changed them."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))),
                           F.sum(F.shiftrightunsigned(h, 32))).first())
