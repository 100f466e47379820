"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import rows


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang the larger (``upward``) or smaller neighbours of every node on its least one.

    Edges are (a, b) with a > b.  Both steps keep components as they are; in turn they
    make every component a star around its least node.
    """
    both = edges.union(edges.select("b", "a")) if upward else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    if upward:
        least = least.withColumn("least", F.least("a", "least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to its component: ``node``, ``component``.

    ``edges`` has two integer columns ``a`` and ``b``; order and repeats do not matter.  A
    component is named by its least node.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, mark = rows.stored(edges, "component-edges"), None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        mark = found
        edges = rows.stored(_stars(_stars(edges, upward=True), upward=False), "component-edges")
