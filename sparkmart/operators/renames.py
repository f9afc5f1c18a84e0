"""Where changed keys lead: each rename is followed to the last one after it.

A rename continues with the first later rename of its new key. Versions only rise, so renames never form
a circle, and every round can double how far each of them sees: 1,000 hops take ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.sequence import last_known_value
from sparkmart.session import checkpointed


def first_rename(heads: DataFrame, renames: DataFrame, key: str, after: str) -> DataFrame:
    """``heads`` with ``rename``, the first rename of their ``key`` at a version above ``after``.

    Heads and renames are put in one order, and a key with very many of them is spread over tasks.
    """
    rows = heads.select(F.col(key).alias("_key"), (-2 * F.col(after) - 1).alias("_place"),
                        F.struct(*heads.columns).alias("head")).unionByName(
        renames.select(F.col("old").alias("_key"), (-2 * F.col("version")).alias("_place"),
                       F.struct("version", "new").alias("_rename")), allowMissingColumns=True)
    found = last_known_value(rows, ["_key"], "_place", F.col("_rename"), "rename")
    return found.where(F.col("head").isNotNull()).select("head.*", "rename")


def rename_ends(renames: DataFrame) -> DataFrame:
    """For each rename (``old``, ``version``) where it leads: ``final``, ``last`` version and ``hops``.

    ``returns`` tells whether a rename on the way gives a key that was renamed before.
    """
    earliest = renames.groupBy(F.col("old").alias("new")).agg(F.min("version").alias("_earliest"))
    back = F.coalesce(F.col("_earliest") < F.col("version"), F.lit(False))
    heads = renames.join(earliest, "new", "left").select("old", "version", "new", back.alias("returns"))
    ends = checkpointed(first_rename(heads, renames, "new", "version").select(
        "old", "version", F.col("new").alias("final"), F.col("version").alias("last"), F.lit(1).alias("hops"),
        "returns", F.col("rename.version").alias("next")))
    while not ends.where(F.col("next").isNotNull()).isEmpty():
        # The next rename is one of the key that this one has reached so far.
        seen = ends.select(F.col("old").alias("final"), F.col("version").alias("next"),
                           F.struct("final", "last", "hops", "returns", "next").alias("on"))
        going = F.col("on").isNotNull()
        ends = checkpointed(ends.join(seen, ["final", "next"], "left").select(
            "old", "version", F.coalesce("on.final", "final").alias("final"), F.coalesce("on.last", "last").alias("last"),
            (F.col("hops") + F.coalesce("on.hops", F.lit(0))).alias("hops"),
            (F.col("returns") | F.coalesce("on.returns", F.lit(False))).alias("returns"),
            F.when(going, F.col("on.next")).alias("next")))
    return ends.drop("next")


def one_per_version(edges: DataFrame) -> DataFrame:
    """Of a key's renames at one version only that to the smallest new key counts."""
    return checkpointed(edges.groupBy("old", "version").agg(F.min("new").alias("new")))


def final_keys(edges: DataFrame, heads: DataFrame) -> DataFrame:
    """``heads``, rows of ``start_key`` and ``since``, with the ``final_key`` that the key became.

    Renames from version ``since`` on are followed, also back to an earlier key. A key without such
    renames is its own final one. ``edges`` has ``old``, ``new`` and ``version``.
    """
    renames = one_per_version(edges)
    started = first_rename(heads.distinct().withColumn("_after", F.col("since") - 1), renames, "start_key", "_after")
    ends = rename_ends(renames).select(F.col("old").alias("start_key"), F.col("version").alias("_first"), "final")
    return started.withColumn("_first", F.col("rename.version")).join(
        ends, ["start_key", "_first"], "left").select(
        "start_key", "since", F.coalesce("final", "start_key").alias("final_key"))


def rename_chains(edges: DataFrame) -> DataFrame:
    """Each renamed ``start_key`` with the ``final_key``, number of ``hops`` and ``last_version``.

    A chain ends before a rename that would lead back to a key it has passed. Only chains that hold
    a rename to a key used before can do so; those are walked hop by hop.
    """
    renames = one_per_version(edges)
    first = renames.groupBy("old").agg(F.min("version").alias("version"))
    ends = checkpointed(first.join(rename_ends(renames), ["old", "version"]))
    straight = ends.where("not returns").select(
        F.col("old").alias("start_key"), F.col("final").alias("final_key"), "hops", F.col("last").alias("last_version"))
    return straight.unionByName(_walked(renames, ends.where("returns").select("old")))


def _walked(renames: DataFrame, starts: DataFrame) -> DataFrame:
    """Chains from ``starts``, one hop in each round, each with the keys it has passed."""
    active = checkpointed(starts.select(
        F.col("old").alias("start_key"), F.col("old").alias("final_key"), F.lit(0).alias("hops"),
        F.lit(None).cast("long").alias("last_version"), F.array("old").alias("passed")))
    done = active.drop("passed").limit(0)
    while not active.isEmpty():
        later = F.col("version") > F.coalesce("last_version", F.col("version") - 1)
        nearest = Window.partitionBy("start_key").orderBy("version")
        hop = active.join(renames.withColumnRenamed("old", "final_key"), "final_key").where(later).withColumn(
            "_n", F.row_number().over(nearest)).where("_n = 1 and not array_contains(passed, new)")
        moved = checkpointed(hop.select("start_key", F.col("new").alias("final_key"), (F.col("hops") + 1).alias("hops"),
                                        F.col("version").alias("last_version"),
                                        F.concat("passed", F.array("new")).alias("passed")))
        done = done.unionByName(active.join(moved, "start_key", "left_anti").drop("passed"))
        active = moved
    return done
