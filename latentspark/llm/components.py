"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b); a component is named by its smallest node.

    Each round first links every node's larger neighbours, then its smaller
    ones, to the smallest node in sight, until the links are stars.  The number
    of rounds grows with the logarithm of the longest path.  Only minimums are
    grouped, so a node with very many links is no burden.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        links = (joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
