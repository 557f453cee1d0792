"""Connected components of a graph given as a table of edges.

Alternates two steps that hang every node under the smallest neighbour it knows
of: first its larger neighbours, then its smaller ones. The graph shrinks to stars
whose centres are the smallest nodes, in a number of rounds that grows with the
logarithm of the graph. Each round is a grouping with partial minima and a join,
so a node with very many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoguard.llm.storage import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (a, b): link each b, and a itself, to the smallest of a and its b's."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two columns of one orderable type; returns (node, component).

    The component is the smallest node that can be reached. Nodes without an edge to
    another node are left out; null ends, loops and repeated edges have no effect.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where((a != b)).distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_hang(larger.where("a > b").distinct()), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
