"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Map linked nodes to the smallest node that they can reach; links have columns a and b.

    Returns (node, root) for each linked node but the roots themselves.

    Every round hangs each node's larger neighbours, then its smaller ones, under its smallest neighbour,
    until each component is a star.  Rounds grow with the logarithm of the longest path; each is stored, so a
    lost executor repeats one round at most.  Nulls, self-links and repeated links change nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")) \
        .filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = small.unionAll(lowest.select("node", F.col("low").alias("root"))).distinct().checkpoint()
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == before:
            return edges
        before = found
