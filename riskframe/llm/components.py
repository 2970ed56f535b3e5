"""Connected components of a table of links, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest node among them and itself.

    ``larger_only`` looks at all neighbours and moves the larger ones; otherwise
    only smaller neighbours count, and the node itself moves as well. The minimum
    is a grouped aggregate and comes back by a join, so that the neighbours of a
    much linked node are never gathered in one place.
    """
    if larger_only:
        links = links.union(links.select("low", "high"))
    least = links.groupBy("high").agg(F.min("low").alias("low")).select("high", F.least("high", "low").alias("root"))
    met = links.join(least, "high")
    if larger_only:
        return met.where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    moved = met.where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(least.select("high", F.col("root").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    ``links`` has two number columns. Links of a node to itself and links with a
    null are ignored; nodes without a link are not returned. Each round writes
    its links to the checkpoint folder and the number of rounds grows with the
    logarithm of the longest chain.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        links = _stars(_stars(links, True).distinct(), False).distinct().checkpoint()
