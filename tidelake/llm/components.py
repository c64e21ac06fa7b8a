"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b``; their order, repeats and loops do not matter. Alternating
    star operations attach all neighbours of a node to the smallest one around it until every component
    is a star. Edges stay distributed, and their number never grows.
    """
    linked = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    while not _only_stars(linked):
        both = linked.unionByName(linked.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = _smallest(large)
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(least.select("a", F.col("least").alias("b")))
        linked = stored(small.where("a != b").distinct(), "edges")
    roots = linked.select(F.col("b").alias("node")).distinct()
    return linked.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(roots.withColumn("component", F.col("node")))


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself, or none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.below").alias("below"), F.max("end.above").alias("above"))
    return nodes.where("below + above > 1").count() == 0
