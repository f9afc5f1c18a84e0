"""Streams equal their batch results, across a stop and restart and a replayed micro-batch."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from sparkmart.operators import changes, resolve
from sparkmart.operators.changes import is_valid
from sparkmart.plans.common import Replication
from sparkmart.plans.models import new_booking_rows
from sparkmart.sources.tables import read_table
from sparkmart.streaming import rollup
from sparkmart.streaming.cdc import MirrorStream, ReplicaStateStream, bounded_parts
from sparkmart.streaming.upsert import UpsertStream
from sparkmart.streaming.versioned import BucketedState


def land(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, as a landing folder fills up.

    Each part is written by Spark into its own folder, and its one data file is linked into
    the landing folder in order.
    """
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, *df.columns)))
    names = []
    for i in range(1, parts + 1):
        out = folder + f"-w{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        data = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        name = os.path.join(folder, f"part-{i - 1:03d}.parquet")
        os.link(os.path.join(out, data), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def run_in_two_goes(spark, job_factory, folder, all_files_writer):
    first = job_factory()
    first.run_to_end()
    all_files_writer()
    second = job_factory()
    second.run_to_end()
    return second


def test_bounded_parts(spark):
    df = spark.range(0, 2500).withColumn("x", F.col("id") % 7)
    parts = bounded_parts(df, 1000)
    assert len(parts) >= 3
    assert all(p.count() <= 1000 for p in parts)
    assert sum(p.count() for p in parts) == 2500


def test_state_stream_equals_batch_and_replay_is_harmless(spark, sf001, work):
    rep = Replication(spark, sf001)
    landing = os.path.join(work, "feed2")
    land(spark, read_table(spark, sf001, "change_feed"), landing, 4, "synced_at")
    state_root = os.path.join(work, "state")
    job = ReplicaStateStream(rep, "bookings", landing, state_root, os.path.join(work, "state-cp"))
    job.initialise(rep.snapshot("bookings"))
    job.run_to_end()
    expected = resolve.latest(rep.candidates("bookings"), ["booking_id"])
    assert_same_rows(spark_rows(job.state())[1], spark_rows(expected)[1], "state")
    last = job.rows.latest()
    before = spark_rows(job.state())[1]
    batch = spark.read.parquet(os.path.join(landing, "part-003.parquet"))
    job.process(batch, last - 1)
    assert_same_rows(spark_rows(job.state())[1], before, "replayed")


def test_a_batch_leaves_large_stored_state_as_it_is(spark, sf001, work):
    rep = Replication(spark, sf001)
    job = ReplicaStateStream(rep, "bookings", f"{sf001}/change_feed.parquet", os.path.join(work, "large"),
                             os.path.join(work, "large-cp"))
    job.rows.small_run = 0
    job.initialise(rep.snapshot("bookings"))
    before = set(job.state().inputFiles())
    batch = rep.feed.where("table_name = 'public.bookings'").orderBy("version", "synced_at").limit(100)
    job.process(batch, 0)
    assert before < set(job.state().inputFiles())
    records = resolve.latest(rep.snapshot("bookings").unionByName(
        changes.stamp(changes.table_records(batch, "public.bookings"), rep.fields("bookings"))), ["booking_id"])
    assert_same_rows(spark_rows(job.state())[1], spark_rows(records)[1], "state")


def test_a_batch_rewrites_only_its_buckets(spark, work):
    state = BucketedState(spark, os.path.join(work, "buckets"), F.col("k") % 4)
    state.update(0, spark.range(400).select(F.col("id").alias("k"), F.lit("old").alias("v")), lambda r: r)

    def files():
        return set(state.read().inputFiles())

    def latest(rows):
        return resolve.top_per_key(rows, ["k"], primary=["v"])

    before = files()
    changed = spark.createDataFrame([(5, "z"), (405, "z")], "k long, v string").repartition(20)
    state.update(1, changed, latest)
    assert len(files() - before) == 1 and len(before - files()) == 1
    assert state.read().where("v = 'z'").count() == 2 and state.read().count() == 401

    def failing(rows):
        return rows.withColumn("v", F.raise_error(F.lit("made up for the test")).cast("string"))

    with pytest.raises(Exception, match="made up"):
        state.update(2, changed, failing)
    assert state.latest() == 1 and state.read().count() == 401


def test_rows_are_rewritten_a_few_times_however_many_batches_follow(spark, work):
    def latest(rows):
        return resolve.top_per_key(rows, ["k"], primary=["v"])

    root = os.path.join(work, "runs")
    state = BucketedState(spark, root, F.col("k") % 2, latest, small_run=0)
    state.update(0, spark.range(2000).select(F.col("id").alias("k"), F.lit(0).alias("v")))
    first = set(state.read().inputFiles())
    for n in range(1, 13):
        state.update(n, spark.range(n * 40, n * 40 + 80).select(F.col("id").alias("k"), F.lit(n).alias("v")))
    assert first <= set(state.read().inputFiles()) and len(state.read().inputFiles()) <= 10
    assert spark.read.parquet(*glob.glob(f"{root}/data/*/*")).count() < 2000 + 12 * 80 * 4
    expected = [(k, min(k // 40, 12) if 40 <= k < 560 else 0) for k in range(2000)]
    assert sorted(map(tuple, state.read().collect())) == expected
    assert sorted(map(tuple, state.read(buckets=[1]).collect())) == expected[1::2]


def test_a_large_bucket_is_written_by_several_tasks(spark, work):
    state = BucketedState(spark, os.path.join(work, "one-bucket"), F.lit(0))
    rows = spark.range(0, 400_000, 1, 8).select("id", F.rand(1).alias("x"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "256k")
    try:
        state.update(0, rows, lambda stored: stored)
    finally:
        spark.conf.set(name, before)
    assert len(state.read().inputFiles()) > 1 and state.read().count() == 400_000


def test_many_small_files_are_one_micro_batch(spark, work):
    source = os.path.join(work, "small-files")
    spark.range(60).select("id", F.col("id").alias("at")).repartition(12).write.parquet(source)
    job = UpsertStream(spark, source, os.path.join(work, "small-model"), os.path.join(work, "small-cp"), ["id"], "at")
    job.run_to_end()
    assert job.rows.latest() == 1 and job.model().count() == 60


def test_upsert_stream_equals_one_shot(spark, sf001, work):
    landing = os.path.join(work, "extract")
    land(spark, read_table(spark, sf001, "booking_batch"), landing, 3, "booking_id")
    job = UpsertStream(spark, landing, os.path.join(work, "model"), os.path.join(work, "model-cp"),
                       keys=["booking_id"], cursor="modified_at", drop_columns=("channel",))
    job.initialise(read_table(spark, sf001, "bookings"))
    job.run_to_end()
    target = read_table(spark, sf001, "bookings")
    new = new_booking_rows(spark, sf001)
    expected = target.join(new.select("booking_id"), "booking_id", "left_anti").unionByName(new)
    assert_same_rows(spark_rows(job.model())[1], spark_rows(expected)[1], "upsert")


def test_rollup_stream_counts_late_samples_once(spark, sf001, work):
    samples = read_table(spark, sf001, "metric_samples")
    landing = os.path.join(work, "metrics")
    land(spark, samples.withColumn("_i", F.monotonically_increasing_id()), landing, 4, "_i")
    job = rollup.MetricsRollupStream(spark, landing, os.path.join(work, "rollup"),
                                     os.path.join(work, "rollup-cp"))
    job.run_to_end()
    clean = samples.where(F.col("value").isNotNull()).dropDuplicates(["container", "metric", "ts"])
    expected = rollup.minute_rollup(clean).select(*rollup.KEYS, "n", "max_value", "last_value")
    assert_same_rows(spark_rows(job.result())[1], spark_rows(expected)[1], "rollup")
    # Files that arrive in the opposite order, as their modification times tell, give the same.
    names = sorted(os.listdir(landing), reverse=True)
    for n, name in enumerate(names):
        os.utime(os.path.join(landing, name), (1_700_000_000 + 60 * n,) * 2)
    back = rollup.MetricsRollupStream(spark, landing, os.path.join(work, "rollup-back"),
                                      os.path.join(work, "rollup-back-cp"))
    back.run_to_end()
    assert_same_rows(spark_rows(back.result())[1], spark_rows(expected)[1], "reversed files")


def test_start_is_idempotent_and_stream_can_be_stopped(spark, sf001, work):
    landing = os.path.join(work, "feed3")
    land(spark, read_table(spark, sf001, "change_feed"), landing, 2, "synced_at")
    rep = Replication(spark, sf001)
    job = MirrorStream(rep, landing, os.path.join(work, "mirror3"), os.path.join(work, "mirror3-cp"))
    first = job.start(available_now=False, processing_time="1 second")
    try:
        again = MirrorStream(rep, landing, os.path.join(work, "mirror3"),
                             os.path.join(work, "mirror3-cp")).start(available_now=False)
        assert again.id == first.id
        first.processAllAvailable()
        assert job.status()["active"] is True
    finally:
        job.stop()
    assert job.status()["active"] is False
    assert job.counts().agg(F.sum("rows")).first()[0] == rep.feed.where(
        F.col("table_name") != "public.tmp_sessions").where(is_valid()).count()


def test_snapshot_then_stream_gives_current_state(spark, sf001, work):
    rep = Replication(spark, sf001)
    landing = os.path.join(work, "feed4")
    land(spark, read_table(spark, sf001, "change_feed"), landing, 3, "synced_at")
    job = MirrorStream(rep, landing, os.path.join(work, "mirror4"), os.path.join(work, "mirror4-cp"))
    job.load_snapshots()
    job.run_to_end()
    expected = resolve.current(rep.candidates("app_users"), ["user_id"])
    assert_same_rows(spark_rows(job.current("app_users"))[1], spark_rows(expected)[1], "current")


def test_bounded_parts_spread_identical_copies(spark):
    df = spark.range(0, 3000).select(F.lit(7).alias("x")).persist()
    parts = bounded_parts(df, 1000)
    assert all(p.count() <= 1000 for p in parts) and sum(p.count() for p in parts) == 3000
