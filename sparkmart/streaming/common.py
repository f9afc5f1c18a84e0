"""Running a stream: one named query per checkpoint, with status and stop."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


#: Input files that one micro-batch takes, by their stored size; one larger file is a batch of its own.
#: Every batch has fixed costs, so their number has to follow the size of the input, not its files.
BATCH_BYTES = 256 * 1024 * 1024


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A file stream over a parquet folder, or over a single parquet file.

    The schema is taken from the data once, as streams need a fixed schema. A number of files per
    micro-batch takes the place of the limit in bytes.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if os.path.basename(path.rstrip("/")).endswith(".parquet") and not _is_dir(spark, path):
        source = path[:-1] + f"[{path[-1]}]"  # a glob naming the one file
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def query_name(prefix: str, checkpoint: str) -> str:
    return f"{prefix}_{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}"


def active_query(spark: SparkSession, name: str) -> StreamingQuery | None:
    for q in spark.streams.active:
        if q.name == name:
            return q
    return None


class StreamJob:
    """A stream bound to its checkpoint: starting it twice returns the running query."""

    prefix = "stream"
    trigger_interval = "60 seconds"  # micro-batch interval of a continuous run

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint
        self.name = query_name(self.prefix, checkpoint)

    def build(self, trigger: dict) -> StreamingQuery:
        raise NotImplementedError

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the stream, or return it if it already runs for this checkpoint.

        ``available_now`` processes what is there in bounded batches and stops; otherwise the
        stream keeps running with a micro-batch every ``processing_time``.
        """
        running = active_query(self.spark, self.name)
        if running is not None:
            return running
        if available_now and processing_time is None:
            return self.build({"availableNow": True})
        return self.build({"processingTime": processing_time or self.trigger_interval})

    def status(self) -> dict:
        q = active_query(self.spark, self.name)
        if q is None:
            return {"name": self.name, "active": False}
        return {"name": self.name, "active": True, **q.status,
                "last_progress": q.lastProgress}

    def stop(self) -> None:
        q = active_query(self.spark, self.name)
        if q is not None:
            q.stop()

    def run_to_end(self) -> None:
        """Process everything available, then stop."""
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
