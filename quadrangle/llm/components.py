"""Connected components of a link table, by repeatedly hanging nodes onto smaller ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hang_larger(links: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours onto the smallest node next to it, or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select("b", F.col("least").alias("a")).distinct().select("a", "b"))


def hang_smaller(links: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours onto the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").where(F.col("a") > F.col("least"))
    return (moved.select(F.col("least").alias("a"), F.col("a").alias("b"))
            .union(least.select(F.col("least").alias("a"), "b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has longs ``a`` and ``b``; order, repeated links and links of a
    node to itself don't matter.  Steps alternate until the links are stars,
    which takes a number of rounds logarithmic in the largest component.  Each
    round's links, never more than at the start, are checkpointed.
    """
    links = (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .where("a < b").distinct().checkpoint())
    mark = None
    while True:
        links = hang_smaller(hang_larger(links)).checkpoint()
        # The links are stars once a round changes none of them.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(links.select("a", "a").distinct())
