"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.session import materialize


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free digest, to tell whether a round changed anything."""
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, over links (a, b).

    Only nodes with a link to another node appear. Each round hangs the larger neighbours of
    every node, then the smaller ones, on the smallest (alternating large and small stars), which
    keeps the number of links from growing and ends after a logarithmic number of rounds. Every
    round is written to the checkpoint folder, so a lost executor costs one round at most.
    """
    links = materialize(links.where(F.col("a") != F.col("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a > b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.select("a", F.col("m").alias("b"))
        links = materialize(small.unionByName(own).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
