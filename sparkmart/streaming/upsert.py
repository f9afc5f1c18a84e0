"""A keyed upsert stream: micro-batches of new rows replace the model's rows with their key.

Among rows of the stream the latest by the cursor column wins, whatever the batch boundaries;
any stream row beats a row the model had before the stream. The model is stored in buckets by key,
and a micro-batch adds only to those it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators import resolve
from sparkmart.sources.tables import bucket_count
from sparkmart.streaming.common import StreamJob, stream_source
from sparkmart.streaming.versioned import KeyedState

_ORIGIN = "_from_stream"


class UpsertStream(StreamJob):
    prefix = "upsert"

    def __init__(self, spark, source_path: str, model_root: str, checkpoint: str,
                 keys: list[str], cursor: str, drop_columns: tuple[str, ...] = (),
                 files_per_trigger: int | None = None, buckets: int | None = None):
        super().__init__(spark, checkpoint)
        self.source_path = source_path
        self.keys, self.cursor, self.drop_columns = keys, cursor, drop_columns
        self.files_per_trigger = files_per_trigger
        self.rows = KeyedState(spark, model_root, keys, buckets or bucket_count(spark, source_path),
                               lambda rows: resolve.top_per_key(rows, keys, primary=[_ORIGIN, cursor]))

    def initialise(self, target: DataFrame) -> None:
        """Store the model as it is before the stream; a model that exists stays."""
        if self.rows.latest() is None:
            self.rows.update(0, target.withColumn(_ORIGIN, F.lit(0)), lambda rows: rows)

    def process(self, batch: DataFrame, epoch: int) -> None:
        rows = batch.drop(*self.drop_columns).dropDuplicates().withColumn(_ORIGIN, F.lit(1))
        self.rows.update(epoch + 1, rows)

    def build(self, trigger: dict):
        source = stream_source(self.spark, self.source_path, self.files_per_trigger)
        return (source.writeStream.queryName(self.name).foreachBatch(self.process)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def model(self) -> DataFrame:
        return self.rows.read().drop(_ORIGIN)
