"""Connected components of a graph in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a long, b long)``; the component is its smallest node.

    Each round ties the larger neighbours of a node to its smallest one, then
    the smaller neighbours likewise, until only stars are left.  The number of
    rounds grows with the logarithm of the longest path.  Rounds are cut off
    by ``checkpoint()``, so a lost executor repeats one round at most.
    """
    up = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = up.union(up.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("a > m").select("a", "m")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = small.union(least).distinct().checkpoint()
        now = up.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return up.select(F.col("a").alias("node"), F.col("b").alias("component")).union(up.select("b", "b").distinct())
