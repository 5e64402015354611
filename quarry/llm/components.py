"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, from edges of ``a`` and ``b``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014).
    Both point nodes to their least neighbour, never list a node's neighbours,
    and need a number of rounds that grows with the logarithm of the graph.
    Nodes that are their own root are not returned.
    """
    edges = written(edges.filter("a != b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").selectExpr("b as a", "m as b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").selectExpr("b as a", "m as b").union(least).distinct()
        edges = written(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
