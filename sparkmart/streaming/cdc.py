"""Streams over the change feed: mirror sync into replica logs, and a live bookings state.

Both are ``foreachBatch`` streams whose writes are keyed by the micro-batch id, so a batch
replayed after a failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators import changes, mirror, resolve
from sparkmart.sources.tables import bucket_count, spread
from sparkmart.streaming.common import StreamJob, stream_source
from sparkmart.streaming.versioned import KeyedState

# The most change records one micro-batch applies, and how long a batch waits for input.
MAX_BATCH_RECORDS = 1_000_000
IDLE_TIMEOUT_SECONDS = 60


def bounded_parts(df: DataFrame, max_records: int) -> list[DataFrame]:
    """Split a micro-batch into parts of at most ``max_records`` rows each.

    Parts are hash buckets of each record and its position in the batch, so identical copies
    spread too, and a batch replayed from the same files splits the same way. The bucket sizes
    are checked, and the split is refined until every part fits.
    """
    n = df.count()
    if n <= max_records:
        return [df]
    df = df.withColumn("__pos", F.monotonically_increasing_id())
    k = math.ceil(n / (max_records * 0.9))
    while True:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(k))
        sizes = df.groupBy(bucket.alias("b")).count().collect()
        if max(r["count"] for r in sizes) <= max_records:
            return [df.where(bucket == i).drop("__pos") for i in range(k)]
        k *= 2


def _write_batch(df: DataFrame, folder: str, batch_id: str) -> None:
    (df.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(folder))


class MirrorStream(StreamJob):
    """Keeps the replica logs current from the change feed, in bounded micro-batches.

    Every replica, the quarantine and the per-batch counts are folders partitioned by
    micro-batch id under ``root``.
    """

    prefix = "mirror"
    trigger_interval = f"{IDLE_TIMEOUT_SECONDS} seconds"

    def __init__(self, rep, feed_path: str, root: str, checkpoint: str,
                 max_records: int = MAX_BATCH_RECORDS, files_per_trigger: int | None = None):
        super().__init__(rep.spark, checkpoint)
        self.rep, self.feed_path, self.root = rep, feed_path, root.rstrip("/")
        self.max_records, self.files_per_trigger = max_records, files_per_trigger

    def process(self, batch: DataFrame, epoch: int) -> None:
        batch = spread(batch).persist()
        try:
            for j, part in enumerate(bounded_parts(batch, self.max_records)):
                bid = f"{epoch:012d}-{j:05d}"
                staged = mirror.stage(self.rep, part, f"{self.root}/_stage/{bid}")
                for m in self.rep.mappings:
                    rows = mirror.destination_rows(staged, m.destination_table)
                    _write_batch(rows, f"{self.root}/{m.destination_table}", bid)
                _write_batch(mirror.quarantine_rows(staged), f"{self.root}/_quarantine", bid)
                _write_batch(mirror.op_counts(staged), f"{self.root}/_counts", bid)
                _write_batch(mirror.unpublished_counts(self.rep, part), f"{self.root}/_unpublished", bid)
        finally:
            batch.unpersist()

    def build(self, trigger: dict):
        source = stream_source(self.spark, self.feed_path, self.files_per_trigger)
        return (source.writeStream.queryName(self.name).foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def load_snapshots(self) -> None:
        """Write the initial snapshot of every mirrored table that takes one, before streaming.

        Snapshot rows carry version 0, so any change from the feed beats them. Loading again
        overwrites the same snapshot partition.
        """
        for m in self.rep.mappings:
            if m.do_snapshot:
                _write_batch(self.rep.snapshot(m.destination_table),
                             f"{self.root}/{m.destination_table}", "snapshot")

    def replica(self, destination: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{destination}").drop("_batch")

    def current(self, destination: str) -> DataFrame:
        """Live rows of a keyed replica, resolved on read."""
        return resolve.current(self.replica(destination), self.rep.keys(destination))

    def counts(self) -> DataFrame:
        return (self.spark.read.parquet(f"{self.root}/_counts").groupBy("destination_table", "op")
                .agg(F.sum("rows").cast("bigint").alias("rows")))


class ReplicaStateStream(StreamJob):
    """Keeps the latest row per key (tombstones kept) of one replica current from the feed.

    The state lies in buckets by key, as many as the feed's size asks for: version 0 is the initial state,
    and batch ``n`` writes version ``n + 1`` by adding to the buckets that its records touch.
    """

    prefix = "state"

    def __init__(self, rep, destination: str, feed_path: str, state_root: str, checkpoint: str,
                 files_per_trigger: int | None = None, buckets: int | None = None):
        super().__init__(rep.spark, checkpoint)
        self.rep, self.destination = rep, destination
        self.feed_path, self.files_per_trigger = feed_path, files_per_trigger
        self.keys = rep.keys(destination)
        self.rows = KeyedState(rep.spark, state_root, self.keys, buckets or bucket_count(rep.spark, feed_path),
                               lambda rows: resolve.latest(rows, self.keys))

    def initialise(self, initial: DataFrame) -> None:
        """Store the state before the stream; a state that exists stays."""
        if self.rows.latest() is None:
            self.rows.update(0, initial)

    def process(self, batch: DataFrame, epoch: int) -> None:
        source = self.rep.mapping(self.destination).source_table
        rows = changes.stamp(changes.table_records(batch, source), self.rep.fields(self.destination))
        # Parsed once, though they are counted by bucket and then written.
        rows.persist()
        try:
            self.rows.update(epoch + 1, rows)
        finally:
            rows.unpersist()

    def build(self, trigger: dict):
        source = stream_source(self.spark, self.feed_path, self.files_per_trigger)
        return (source.writeStream.queryName(self.name).foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def state(self) -> DataFrame:
        return self.rows.read()
