"""Connected components of a graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palmwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; a root is its component's smallest node.

    Each step hangs nodes onto the smallest neighbour, of larger nodes first and of smaller ones
    then, until nothing changes; the number of steps grows with the logarithm of the longest path.
    """

    def lowest(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("a").agg(F.min("b").alias("low")), "a")

    rows = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    rows, before = materialize(rows), None
    while True:
        state = rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return rows.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = rows.union(rows.select("b", "a"))
        large = lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        small = lowest(large).select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        rows = materialize(small.select("e.a", "e.b").where("a != b").distinct())
