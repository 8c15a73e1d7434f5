"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.storage import keep


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``(node, root)`` for ``links`` of longs ``(a, b)``.

    Large-star and small-star steps alternate until nothing changes: every node
    hands its smallest neighbour to its larger, then to its smaller ones, which
    ends after a few rounds even for long chains.  Each round is a grouped
    minimum and a join, so no node's neighbours meet in one task, and each is
    written to shared storage.  Nodes without a link do not appear.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = keep(links.where("a <> b").select(larger, smaller).distinct())
    before = None
    while before != (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()):
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        star = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = star.groupBy("a").agg(F.min("b").alias("low"))
        edges = keep(
            star.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                         F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
