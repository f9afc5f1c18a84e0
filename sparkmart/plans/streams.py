"""Streaming jobs, each run here over everything available and then stopped.

Every run gets its own checkpoint and output folders under the shared work folder; started again
with the same checkpoint, a job resumes after its last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.plans.common import Replication
from sparkmart.plans.replication import BOOKINGS, typed_bookings
from sparkmart.session import run_folder
from sparkmart.sources.tables import read_table, table_path
from sparkmart.spec import DELETED
from sparkmart.streaming.cdc import MirrorStream, ReplicaStateStream
from sparkmart.streaming.rollup import MetricsRollupStream
from sparkmart.streaming.upsert import UpsertStream

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = (
    "mirror_stream_sync",
    "bookings_current_stream",
    "bookings_stream_upsert",
    "metrics_stream_minutely",
)


def mirror_stream_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replicas kept current from the change feed read as a stream; replica rows per table and op."""
    rep = Replication(spark, base_dir)
    root = run_folder(spark, "mirror-stream")
    job = MirrorStream(rep, table_path(base_dir, "change_feed"), f"{root}/replicas",
                       f"{root}/checkpoint")
    job.run_to_end()
    return job.counts()


def bookings_current_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live bookings maintained from the change feed read as a stream, from the snapshot on."""
    rep = Replication(spark, base_dir)
    root = run_folder(spark, "bookings-state")
    job = ReplicaStateStream(rep, BOOKINGS, table_path(base_dir, "change_feed"), f"{root}/state",
                             f"{root}/checkpoint")
    job.initialise(rep.snapshot(BOOKINGS))
    job.run_to_end()
    live = job.state().where(F.col(DELETED) == 0).drop(DELETED)
    return typed_bookings(live)


def bookings_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bookings model upserted from the second extract read as a stream of micro-batches."""
    root = run_folder(spark, "bookings-upsert")
    job = UpsertStream(spark, table_path(base_dir, "booking_batch"), f"{root}/model",
                       f"{root}/checkpoint", keys=["booking_id"], cursor="modified_at",
                       drop_columns=("channel",))
    job.initialise(read_table(spark, base_dir, "bookings"))
    job.run_to_end()
    return job.model()


def metrics_stream_minutely(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute roll-ups of metric samples read as a stream, late samples included."""
    root = run_folder(spark, "metrics-rollup")
    job = MetricsRollupStream(spark, table_path(base_dir, "metric_samples"), f"{root}/rollup",
                              f"{root}/checkpoint")
    job.run_to_end()
    return job.result()
