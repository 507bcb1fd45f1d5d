"""Connected components of links that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node that has a link with the smallest node it can reach.

    `links` has two integer columns, a and b. Returns node, component; nodes that are their own component are left out.
    Alternating star operations: each round first hangs larger neighbours, then smaller ones, on the smallest
    neighbour, until every component is one star. Each round is a minimum per node, which Spark pre-aggregates, and
    one join, whose large partitions it can split. Rounds are cut off by a reliable checkpoint.
    """
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    stars = stars.checkpoint()
    before = None
    for _ in range(MOST_ROUNDS):
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                              F.col("m").alias("v"))
        stars = small.where("u > v").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
