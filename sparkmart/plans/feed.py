"""Change-feed analytics: lag, volume, most-changed keys, distinct bookers, heavy keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions import utc_date, utc_hour
from sparkmart.operators import changes, gaps, heavy, mirror
from sparkmart.operators.sequence import last_known_value
from sparkmart.plans.common import Replication
from sparkmart.session import checkpointed
from sparkmart.sources.tables import read_table

_US = 1_000_000

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = (
    "feed_lag_by_table_hour",
    "feed_volume_by_table_day",
    "top_changed_keys",
    "approx_distinct_bookers_daily",
    "approx_heavy_keys",
    "feed_gap_report",
    "bookings_late_changes",
    "consistent_read_points",
)


def feed_lag_by_table_hour(spark: SparkSession, base_dir: str, late_after_s: float = 3600.0) -> DataFrame:
    """Replication lag per source table and UTC commit hour, over every record."""
    feed = read_table(spark, base_dir, "change_feed", ["table_name", "commit_ts", "synced_at"])
    lag = (F.unix_micros("synced_at") - F.unix_micros("commit_ts")) / F.lit(float(_US))
    return (feed.select("table_name", utc_hour("commit_ts").alias("hour"), lag.alias("lag"))
            .groupBy("table_name", "hour")
            .agg(F.count(F.lit(1)).alias("records"), F.avg("lag").alias("mean_lag_s"),
                 F.max("lag").alias("max_lag_s"),
                 F.count_if(F.col("lag") > late_after_s).alias("late")))


def feed_volume_by_table_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct changes and keys per source table, UTC commit day and op."""
    distinct = changes.distinct_changes(
        changes.with_image_digest(read_table(spark, base_dir, "change_feed")))
    return (distinct.select("table_name", utc_date("commit_ts").alias("day"), "op", "row_key")
            .groupBy("table_name", "day", "op")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("row_key").alias("keys")))


def top_changed_keys(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most often changed keys of each source table, ties to the smaller key.

    The rank filter is planned as a partial top-k before the shuffle, so each task sends at most
    ``k`` keys per table.
    """
    feed = read_table(spark, base_dir, "change_feed").where(F.col("row_key").isNotNull())
    counts = (changes.distinct_changes(changes.with_image_digest(feed)).groupBy("table_name", "row_key")
              .agg(F.count(F.lit(1)).alias("changes")))
    w = Window.partitionBy("table_name").orderBy(F.desc("changes"), F.asc("row_key"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("table_name", F.col("rank").cast("int"), "row_key", "changes"))


def approx_distinct_bookers_daily(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with changed bookings per UTC commit day (HyperLogLog++)."""
    feed = read_table(spark, base_dir, "change_feed")
    recs = changes.table_records(feed, "public.bookings").where(F.col("op").isin("I", "U"))
    user = F.get_json_object("after", "$.user_id").try_cast("bigint")
    return (recs.select(utc_date("commit_ts").alias("day"), user.alias("user_id"))
            .groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def approx_heavy_keys(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Keys receiving at least ``threshold`` of all keyed change records, with their share."""
    feed = read_table(spark, base_dir, "change_feed", ["table_name", "row_key"])
    keyed = feed.where(F.col("row_key").isNotNull())
    return (heavy.heavy_keys(keyed, ["table_name", "row_key"], threshold)
            .select("table_name", "row_key", F.col("share").cast(T.DoubleType())))


def _first_arrivals(rep: Replication) -> DataFrame:
    """Every valid change of a mirrored table once, however often delivered, as it first arrived."""
    valid = mirror.route(rep.feed, rep.mappings).where(F.col("reason").isNull())
    return changes.with_image_digest(valid).groupBy(
        "destination_table", "version", "op", "row_key", "commit_ts", "images").agg(
        F.min("synced_at").alias("synced_at"))


def bookings_late_changes(spark: SparkSession, base_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Changes that arrived late, per replica and day, and for how long the replica was stale.

    A replica is stale from the commit of a late change until its first arrival; overlapping spans
    count once. Spans are cut at every full hour, equal parts are counted once before they are
    ordered, and each hour is merged apart from the others; so no task holds an outage's whole day.
    """
    arrived = _first_arrivals(Replication(spark, base_dir))
    start, end = F.unix_micros("commit_ts"), F.unix_micros("synced_at")
    late = arrived.select("destination_table", start.alias("start"), end.alias("end")).where(
        F.col("end") - F.col("start") > late_after_s * _US)
    hour_us = 3_600 * _US
    first, last = F.floor(F.col("start") / hour_us), F.floor((F.col("end") - 1) / hour_us)
    committed, delay = F.col("hour") == first, F.col("end") - F.col("start")
    parts = late.withColumn("hour", F.explode(F.sequence(first, last))).select(
        "destination_table", "hour", committed.cast("long").alias("late"), F.when(committed, delay).alias("delay"),
        F.greatest(F.col("start"), F.col("hour") * hour_us).alias("start"),
        F.least(F.col("end"), (F.col("hour") + 1) * hour_us).alias("end")).groupBy(
        "destination_table", "hour", "start", "end").agg(F.sum("late").alias("late"), F.max("delay").alias("delay"))
    before = (Window.partitionBy("destination_table", "hour").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    added = F.greatest(F.col("end") - F.greatest(F.col("start"), covered), F.lit(0))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return (parts.withColumn("stale", added).groupBy("destination_table", day.alias("day"))
            .agg(F.sum("late").alias("late_changes"), (F.max("delay") / _US).alias("max_delay_s"),
                 (F.sum("stale") / _US).alias("stale_s")))


def consistent_read_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each hour the newest version that all replicas can be read at, and changes held back by it.

    A version can be read once it and all versions before it have arrived, in every mirrored table.
    So an hour's version is the last one before the smallest that is still missing then. There is
    one such border for each hour at most; versions are counted between borders, never in one task.
    """
    hour_us = 3_600 * _US
    arrived = checkpointed(_first_arrivals(Replication(spark, base_dir)).groupBy(
        "version", F.ceil(F.unix_micros("synced_at") / hour_us).alias("hour")).agg(F.count("*").alias("n")))
    hours = arrived.groupBy("hour").agg(F.sum("n").alias("n"), F.min("version").alias("least"))
    every = hours.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("hour"))
    until = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    points = every.join(hours, "hour", "left").select(
        "hour", F.min("least").over(later).alias("missing"), F.sum("n").over(until).alias("arrived"))
    # A border comes before the changes of its own version.
    borders = points.where("missing is not null").select(
        F.lit(0).alias("feed"), (F.col("missing") * 2).alias("place"), F.col("missing").alias("border")).distinct()
    placed = arrived.select(F.lit(0).alias("feed"), (F.col("version") * 2 + 1).alias("place"), "version", "n")
    spans = last_known_value(placed.unionByName(borders, allowMissingColumns=True), ["feed"], "place",
                             F.col("border"), "since").where("version is not null").groupBy("since").agg(
        F.max("version").alias("newest"), F.sum("n").alias("n"))
    order = Window.orderBy(F.asc_nulls_first("since"))
    below = spans.select(F.lead("since").over(order).alias("border"), F.col("newest").alias("read_version"),
                         F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("readable"))
    return points.join(below, F.col("missing").eqNullSafe(F.col("border")), "left").select(
        F.timestamp_micros(F.col("hour") * hour_us).alias("as_of"), "read_version",
        (F.col("arrived") - F.coalesce("readable", F.lit(0))).alias("held_back"))


def feed_gap_report(spark: SparkSession, base_dir: str, least: float = 10) -> DataFrame:
    """Spans without any commit of a table that would usually have had ``least`` or more of them then."""
    return gaps.unusual_gaps(read_table(spark, base_dir, "feed_commits"), "table_name", "commit_ts", least)
