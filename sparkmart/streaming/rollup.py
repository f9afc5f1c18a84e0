"""A streaming one-minute roll-up of metric samples that counts every sample once, however late.

The state holds the distinct samples, in buckets by hour, so a micro-batch rewrites only the hours
that it has samples of. Roll-ups are worked out from the state, so neither the order of files nor
the way they are cut into micro-batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.streaming.common import StreamJob, stream_source
from sparkmart.streaming.versioned import BucketedState

KEYS = ["container", "metric", "window_start"]
SAMPLE = ["container", "metric", "ts"]
#: Buckets that the containers of an hour are spread over.
SPREAD = 16


def minute_rollup(samples: DataFrame) -> DataFrame:
    """Per container, metric and minute: samples, maximum, and latest value with its time."""
    return (samples.groupBy("container", "metric",
                            F.window("ts", "1 minute").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("max_value"),
                 F.max_by("value", "ts").alias("last_value"), F.max("ts").alias("last_ts")))


class MetricsRollupStream(StreamJob):
    prefix = "rollup"

    def __init__(self, spark, source_path: str, root: str, checkpoint: str,
                 files_per_trigger: int | None = None, spread: int = SPREAD):
        super().__init__(spark, checkpoint)
        self.source_path, self.files_per_trigger = source_path, files_per_trigger
        hour = F.floor(F.unix_seconds("ts") / 3600)
        self.samples = BucketedState(spark, root, (hour * spread + F.pmod(
            F.xxhash64("container"), F.lit(spread))).cast("long"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        rows = batch.where(F.col("value").isNotNull()).select(*SAMPLE, "value")
        self.samples.update(epoch + 1, rows, lambda stored: stored.dropDuplicates(SAMPLE))

    def build(self, trigger: dict):
        samples = stream_source(self.spark, self.source_path, self.files_per_trigger)
        return (samples.writeStream.queryName(self.name).foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def result(self) -> DataFrame:
        samples = self.samples.read()
        if samples is None:
            samples = self.spark.createDataFrame(
                [], "container string, metric string, ts timestamp, value double")
        return minute_rollup(samples).select(*KEYS, F.col("n").cast("bigint"), "max_value",
                                             "last_value")
