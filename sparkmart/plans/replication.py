"""Replica jobs: snapshots, replica logs, history, latest and current state, and merges.

Each job is a function of ``(spark, base_dir)`` that reads whole tables from ``base_dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import code_upper, date_id
from sparkmart.functions.values import amount_decimal
from sparkmart.operators import changes, mirror, resolve
from sparkmart.plans.common import SNAPSHOT_LOAD_TIME, Replication, instant, utc
from sparkmart.session import run_folder
from sparkmart.sources.store import TableStore
from sparkmart.sources.tables import bucket_count, table_path
from sparkmart.spec import DELETED, SYNCED_AT, VERSION

USERS, BOOKINGS, AUDIT = "app_users", "bookings", "audit_log"

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = (
    "users_live_by_country_day",
    "users_current",
    "users_history",
    "users_latest_versions",
    "users_replica_log",
    "snapshot_users",
    "snapshot_bookings",
    "bookings_current",
    "users_key_updates",
    "users_as_of",
    "users_resync",
    "replica_compaction",
    "mirror_reinstall",
    "bookings_apply_batch",
    "daily_batch_fold",
)


def _live_columns(df: DataFrame) -> DataFrame:
    return df.drop(DELETED)


# -- snapshots ---------------------------------------------------------------------------------

def snapshot_users(spark: SparkSession, base_dir: str,
                   load_time: datetime = SNAPSHOT_LOAD_TIME) -> DataFrame:
    """Initial snapshot of the users source into the users replica, written and read back.

    Only declared columns that the source has are read and written, with version 0, not deleted,
    and the load time.
    """
    return _write_snapshot(spark, base_dir, USERS, load_time)


def snapshot_bookings(spark: SparkSession, base_dir: str,
                      load_time: datetime = SNAPSHOT_LOAD_TIME) -> DataFrame:
    """Initial snapshot of the bookings source into the bookings replica, written and read back.

    The amount stays the exported text; typing it is a later step.
    """
    return _write_snapshot(spark, base_dir, BOOKINGS, load_time)


def _write_snapshot(spark, base_dir, destination, load_time) -> DataFrame:
    rep = Replication(spark, base_dir, load_time)
    store = TableStore(spark)
    return store.replace(destination, rep.snapshot(destination))


# -- logs, history and state -------------------------------------------------------------------

def users_replica_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stamped replica row per valid published user change, repeats kept."""
    return Replication(spark, base_dir).log(USERS)


def users_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every user key from snapshot and feed, redeliveries collapsed."""
    rep = Replication(spark, base_dir)
    return resolve.history(rep.candidates(USERS), rep.keys(USERS))


def users_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest version of each user key, tombstones included."""
    rep = Replication(spark, base_dir)
    return resolve.latest(rep.candidates(USERS), rep.keys(USERS))


def users_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live users: latest version per key wins, then tombstones are dropped."""
    rep = Replication(spark, base_dir)
    return _live_columns(resolve.current(rep.candidates(USERS), rep.keys(USERS)))


def typed_bookings(df: DataFrame) -> DataFrame:
    """Bookings replica rows with the amount typed as ``decimal(38,2)``."""
    return df.withColumn("amount", amount_decimal("amount"))


def bookings_state(rep: Replication) -> DataFrame:
    """Latest row per booking over snapshot and feed, tombstones kept, amount typed."""
    return typed_bookings(resolve.latest(rep.candidates(BOOKINGS), rep.keys(BOOKINGS)))


def bookings_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live bookings from snapshot and feed, with the amount typed as a decimal."""
    rep = Replication(spark, base_dir)
    live = resolve.current(rep.candidates(BOOKINGS), rep.keys(BOOKINGS))
    return _live_columns(typed_bookings(live))


def users_live_by_country_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live users per normalised country and modification day (``yyyyMMdd`` key)."""
    cur = users_current(spark, base_dir)
    return (cur.select(code_upper("country").alias("country"),
                       date_id("modified_at").alias("date_id"))
            .groupBy("country", "date_id").agg(F.count(F.lit(1)).alias("n")))


def users_key_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live users with primary-key updates switched on.

    An update that moves a row to a new key also tombstones the old key, at the same version.
    """
    rep = Replication(spark, base_dir)
    keys = rep.keys(USERS)
    fields = rep.fields(USERS)
    key_type = {f.name: f.dataType for f in fields}[keys[0]]
    tombs = changes.key_update_tombstones(rep.records(USERS), keys[0], key_type, fields)
    cands = rep.candidates(USERS).unionByName(tombs)
    return _live_columns(resolve.current(cands, keys))


def users_as_of(spark: SparkSession, base_dir: str,
                as_of: datetime = utc("2025-03-15 12:00:00")) -> DataFrame:
    """Users live at a commit time: the snapshot and the changes committed up to then.

    Records committed later never count, even when they arrived earlier.
    """
    rep = Replication(spark, base_dir)
    cands = rep.candidates(USERS, extra=["commit_ts"])
    upto = cands.where(F.col("commit_ts").isNull() | (F.col("commit_ts") <= instant(as_of)))
    return _live_columns(resolve.current(upto.drop("commit_ts"), rep.keys(USERS)))


def users_resync(spark: SparkSession, base_dir: str, cut: datetime = utc("2025-03-16 00:00:00"),
                 store: TableStore | None = None) -> DataFrame:
    """Rebuild the users replica from a fresh snapshot taken at ``cut``.

    The fresh snapshot is the live state from changes committed before the cut. Its rows are
    stamped with the feed version at the cut, keys it lacks become tombstones at that version,
    and changes committed from the cut on still win. The result replaces the replica in ``store``.
    """
    rep = Replication(spark, base_dir)
    keys = rep.keys(USERS)
    cands = rep.candidates(USERS, extra=["commit_ts"])
    before = cands.where(F.col("commit_ts").isNull() | (F.col("commit_ts") < instant(cut)))
    after = cands.where(F.col("commit_ts") >= instant(cut)).drop("commit_ts")
    fresh = fresh_snapshot(before.drop("commit_ts"), keys, version_at(rep, cut), cut)
    return (store or TableStore(spark)).replace(USERS, resolve.latest(fresh.unionByName(after), keys))


def version_at(rep: Replication, cut: datetime) -> int | None:
    """The feed's last version before a commit time."""
    return rep.feed.where(F.col("commit_ts") < instant(cut)).agg(F.max("version")).first()[0]


def fresh_snapshot(log: DataFrame, keys: list[str], version: int | None, cut: datetime) -> DataFrame:
    """One row for each key of a replica log, live or tombstone, stamped as taken at ``cut``."""
    stamped = {VERSION: F.lit(version).cast("bigint"), SYNCED_AT: instant(cut)}

    def at_cut(name: str) -> Column:
        if name in stamped:
            return stamped[name].alias(name)
        if name in keys or name == DELETED:
            return F.col(name)
        # Of a key that is gone nothing else is kept.
        return F.when(F.col(DELETED) == 0, F.col(name)).alias(name)

    latest = resolve.latest(log, keys)
    return latest.select(*[at_cut(c) for c in latest.columns])


def mirror_reinstall(spark: SparkSession, base_dir: str, cut: datetime = utc("2025-03-16 00:00:00"),
                     store: TableStore | None = None) -> DataFrame:
    """Install all mirrors over existing replicas, then sync the feed from ``cut`` on.

    A keyed table whose mapping says ``resync`` gets a fresh snapshot in place of its log; the
    other logs stay as they are. Replicas that ``store`` lacks are first built up to ``cut``. The
    feed's images are parsed once, for all tables.
    Returns the size of each log, and its live and tombstoned keys.
    """
    rep = Replication(spark, base_dir)
    store = store or TableStore(spark)
    version, reports = version_at(rep, cut), []
    staged = mirror.stage(rep, rep.feed, run_folder(spark, "reinstall-stage"))
    before, after = (staged.where(c) for c in (F.col("commit_ts") < instant(cut), F.col("commit_ts") >= instant(cut)))
    for mapping in rep.mappings:
        name, keys = mapping.destination_table, rep.keys(mapping.destination_table)
        if not store.exists(name):
            old = mirror.destination_rows(before, name)
            store.replace(name, rep.snapshot(name).unionByName(old) if rep.has_snapshot(name) else old)
        resynced = bool(mapping.resync and keys)
        if resynced:
            store.replace(name, fresh_snapshot(store.read(name), keys, version, cut))
        log = store.append(name, mirror.destination_rows(after, name))
        totals = log.agg(F.count(F.lit(1)).alias("log_rows"))
        if keys:
            tops = resolve.latest(log.select(*keys, VERSION, DELETED, SYNCED_AT), keys).agg(
                F.count_if(F.col(DELETED) == 0).alias("live"),
                F.count_if(F.col(DELETED) == 1).alias("tombstoned")).first()
            live, tombstoned = tops["live"], tops["tombstoned"]
        else:
            live = tombstoned = None
        reports.append((name, resynced, totals.first()["log_rows"], live, tombstoned))
    return spark.createDataFrame(reports, "destination_table string, resynced boolean, "
                                          "log_rows bigint, live bigint, tombstoned bigint")


def replica_compaction(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rewrite the keyed replica logs to each key's latest row; returns those rows' system columns.

    Current state then reads one row per key. Tombstones stay, so an older change that arrives
    later still loses. Logs that ``store`` lacks are first written to it, from the snapshots and
    the feed. A compacted log is complete before it takes the place of the old one.
    """
    rep = Replication(spark, base_dir)
    store = store or TableStore(spark)
    compacted = []
    for name in (USERS, BOOKINGS):
        keys = rep.keys(name)
        if not store.exists(name):
            store.replace(name, rep.candidates(name))
        log = store.replace(name, resolve.latest(store.read(name), keys))
        compacted.append(log.select(F.lit(name).alias("destination_table"),
                                    F.col(keys[0]).cast("bigint").alias("row_key"),
                                    VERSION, DELETED, SYNCED_AT))
    return compacted[0].unionByName(compacted[1])


# -- merges ------------------------------------------------------------------------------------

def bookings_apply_batch(spark: SparkSession, base_dir: str,
                         cut: datetime = utc("2025-03-16 00:00:00"),
                         buckets: int | None = None) -> DataFrame:
    """Fold the booking changes that arrived from ``cut`` on into the state stored before it.

    The state is stored bucketed by key hash, tombstones kept; the bucket count follows the
    size of the source table (about 256 MB per bucket). The batch reads and rewrites only the
    buckets it touches: each is written to a new folder and then repointed, so a failed merge
    leaves the old state readable and untouched buckets are never rewritten.
    """
    if buckets is None:
        buckets = bucket_count(spark, table_path(base_dir, "bookings"))
    rep = Replication(spark, base_dir)
    keys = rep.keys(BOOKINGS)
    cut_ts = instant(cut)
    log = rep.log(BOOKINGS)
    store = TableStore(spark)
    stored = resolve.latest(rep.snapshot(BOOKINGS).unionByName(log.where(F.col(SYNCED_AT) < cut_ts)), keys)
    bucketed = stored.withColumn(resolve.BUCKET, resolve.key_bucket(keys, buckets))
    store.replace(BOOKINGS, bucketed.repartition(buckets, resolve.BUCKET), partition_by=[resolve.BUCKET])
    new_state = resolve.fold_into_store(store, BOOKINGS, log.where(F.col(SYNCED_AT) >= cut_ts),
                                        keys, buckets)
    return typed_bookings(new_state.drop(resolve.BUCKET))


def daily_batch_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold booking changes into the replica one arrival day at a time; report each day's state.

    The state after day d is the top row per key over the snapshot and the batches up to d, so all
    days are computed in one pass: the top row per (key, day), then a running maximum per key in
    day order. A key changes on a day when its running top row differs from the day before.
    """
    rep = Replication(spark, base_dir)
    keys = rep.keys(BOOKINGS)
    snap = rep.snapshot(BOOKINGS).withColumn("day", F.lit(None).cast("date"))
    log = rep.log(BOOKINGS).withColumn("day", F.to_date(F.date_from_unix_date(
        F.floor(F.unix_micros(SYNCED_AT) / F.lit(86_400_000_000)).cast("int"))))
    data_cols = [c for c in snap.columns if c not in keys and c not in (VERSION, DELETED, SYNCED_AT, "day")]
    # Only each day's top row of a key is shuffled.
    rank = F.struct(F.col(VERSION), F.col(DELETED), F.col(SYNCED_AT),
                    *[F.col(c) for c in data_cols])
    per_day = resolve.latest(snap.unionByName(log), [*keys, "day"]).select(*keys, "day", rank.alias("top"))
    w = Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_first())
    running = (per_day
               .withColumn("state", F.max("top").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("prev", F.lag("state").over(w)))
    live_delta = (F.when(F.col("state")[DELETED] == 0, 1).otherwise(0)
                  - F.when(F.col("prev").isNotNull() & (F.col("prev")[DELETED] == 0), 1).otherwise(0))
    tomb_delta = (F.when(F.col("state")[DELETED] == 1, 1).otherwise(0)
                  - F.when(F.col("prev").isNotNull() & (F.col("prev")[DELETED] == 1), 1).otherwise(0))
    changed = F.when(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("state")), 1) \
        .otherwise(0)
    deltas = running.select("day", live_delta.alias("dl"), tomb_delta.alias("dt"),
                            changed.alias("ch"))
    # One row per arrival day plus the snapshot (day NULL); the running sums start from it.
    daily = (deltas.groupBy("day")
             .agg(F.sum("dl").alias("dl"), F.sum("dt").alias("dt"), F.sum("ch").alias("changed")))
    order = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (daily
            .select("day",
                    F.sum("dl").over(order).cast("bigint").alias("live"),
                    F.sum("dt").over(order).cast("bigint").alias("tombstoned"),
                    F.col("changed").cast("bigint").alias("changed"))
            .where(F.col("day").isNotNull()))
