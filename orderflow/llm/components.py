"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is its component's smallest node.

    Alternates two steps: each node's larger neighbours are tied to its smallest
    one, then its smaller neighbours are.  Every step keeps the components and
    pulls the edges towards stars, in a number of rounds that grows with the
    logarithm of the graph's size.  It ends when only stars are left.  An edge
    from a node to itself is left out.
    """
    current = written(edges.select("a", "b").where("a <> b").distinct(), "component-edges")
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = tied.groupBy("a").agg(F.min("b").alias("least"))
        smaller = tied.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = written(smaller.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct(), "component-edges")
        # In a star, every node but the centre has one edge out and none in.
        ends = current.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")), F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))).alias("end"))
        between = ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.count("*").alias("all")).where("out > 1 or out = 1 and all > 1")
        if not between.limit(1).count():
            roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
