"""Connected components of large graphs as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.llm.staging import staged


def _points_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.filter("b > a").join(smallest, "a").select(F.col("m").alias("a"), "b").distinct()


def _gathers_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``a`` is below ``b`` in all edges."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(smallest, "b").filter("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(smallest.select(F.col("m").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the component's smallest node.

    Alternates two rounds of re-linking until each component is a star around its
    smallest node, which takes a number of rounds about the logarithm of its size.
    Each round is written to the shared folder; the session only sees a count and a
    checksum.  Loops and NULL ends are ignored; repeated edges change nothing.
    """
    current = staged(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .distinct(), "components")
    mark = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark or not seen[0]:
            return current.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        mark = seen
        current = staged(_gathers_smaller(_points_to_smallest(current)), "components")
