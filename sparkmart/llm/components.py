"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each node's component, from links ``(a, b)``: columns ``node``, ``root``.

    In turn, every node passes its smallest neighbour on to its larger ones, and then to its
    smaller ones, until only links to each component's smallest member are left. The number of
    rounds grows with the logarithm of a component's size. A hub's links are never gathered: they
    are combined before the shuffle, and joined back in partitions that may be split.
    """
    edges = checkpointed(_downward(links.select("a", "b")))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
        large = _downward(larger)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = checkpointed(_downward(smaller.union(least)))
        changed = after.exceptAll(edges).limit(1).count() or edges.exceptAll(after).limit(1).count()
        edges = after
        if not changed:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller; links of a node to itself vanish."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b")).distinct()
