"""Connected components of a graph too large for one machine.

Alternates two star operations on the edge table: every node's larger, then
its smaller neighbours are re-attached to the smallest node it sees. The
edges shrink to one star per component in a logarithmic number of rounds,
whatever its shape. A node's smallest neighbour is found by an aggregate that
combines before the shuffle, and handed back by a join whose large partitions
adaptive execution can split, so a hub with millions of edges is no single
task's work. Nothing is broadcast: stored edges are several times larger in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.common import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges point from ``u`` to ``v`` with ``u > v``."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = both.join(least.hint("merge"), "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; component is its smallest node.

    Loops and repeated edges are harmless; edges with a NULL end are ignored.
    A node that only has a loop is not listed. An empty table gives no rows.
    """
    now = staged(edges.where("a <> b")
                 .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = found
        now = staged(_star(_star(now, True), False), "edges")
