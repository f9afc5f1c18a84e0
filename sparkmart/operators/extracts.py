"""Type-2 history of a table without a change log, kept by comparing extracts of it.

Extracts may come in any order, and more than once. The newest one is compared with the open rows only.
An older one can split a stored interval, and what follows it then depends on what later extracts said;
so every extract is kept, and the keys whose history an older one changes are worked out anew from them.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.session import checkpointed
from sparkmart.streaming.versioned import KeyedState


class ExtractHistory:
    """The history under ``root`` of rows told apart by ``key``, with ``valid_from`` and ``valid_to``.

    A row opens where an extract differs from the one before it in a ``compared`` column (null equals
    null), and closes where the next one opens. Keys that an extract lacks stay as they are. It is
    stored in buckets by key, of which a run rewrites only those with changes.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, compared: list[str], buckets: int = 1):
        self.spark, self.root, self.key, self.compared = spark, root.rstrip("/"), key, compared
        self.state = KeyedState(spark, f"{self.root}/history", [key], buckets)

    @property
    def extracts(self) -> dict[str, str]:
        """Folder of each extract taken so far, by its time."""
        return self.state.settings.get("extracts", {})

    def read(self) -> DataFrame:
        return self.state.read()

    def add(self, extract: DataFrame, at: datetime) -> None:
        """Take an extract of the time ``at`` (UTC), with one row per key; rows without a key are left
        out. An extract of a time that was taken before changes nothing."""
        time = at.isoformat()
        if time in self.extracts:
            return
        folder = f"{self.root}/extracts/{uuid.uuid4().hex}"
        extract.where(F.col(self.key).isNotNull()).withColumn(
            "valid_from", F.lit(at).cast("timestamp")).write.parquet(folder)
        rows = self.spark.read.parquet(folder)
        newest = all(datetime.fromisoformat(t) < at for t in self.extracts)
        settings = self.state.settings
        self.state.settings = settings | {"extracts": self.extracts | {time: folder}}
        try:
            (self._continue if newest else self._insert)(rows, (self.state.latest() or 0) + 1)
        except BaseException:
            self.state.settings = settings
            raise

    def _continue(self, rows: DataFrame, version: int) -> None:
        """Open rows that are new or differ from the open ones, which they close."""
        rows, stored = rows.withColumn("valid_to", F.lit(None).cast("timestamp")), self.read()
        if stored is not None:
            known = stored.where(F.col("valid_to").isNull()).select(
                self.key, F.struct(*self.compared).alias("_old"), F.lit(True).alias("_open"))
            differs = F.col("_open").isNull() | ~F.struct(*self.compared).eqNullSafe(F.col("_old"))
            rows = checkpointed(rows.join(known, self.key, "left").where(differs).drop("_old", "_open"))
        opened = rows.select(self.key, F.col("valid_from").alias("_from"))

        def closed(both: DataFrame) -> DataFrame:
            ends = F.col("valid_to").isNull() & (F.col("valid_from") < F.col("_from"))
            return both.join(opened, self.key, "left").withColumn(
                "valid_to", F.when(ends, F.col("_from")).otherwise(F.col("valid_to"))).drop("_from")

        self.state.update(version, rows, closed)

    def _insert(self, rows: DataFrame, version: int) -> None:
        """Work out the history of an older extract's keys from all extracts, and store what changed."""
        keys = rows.select(self.key)
        seen = self.spark.read.schema(rows.schema).parquet(*self.extracts.values()).join(keys, self.key, "left_semi")
        in_time = Window.partitionBy(self.key).orderBy("valid_from")
        values = F.struct(*self.compared)
        first = F.row_number().over(in_time) == 1
        opened = seen.withColumn("_opens", first | ~values.eqNullSafe(F.lag(values).over(in_time))).where("_opens")
        worked_out = checkpointed(opened.drop("_opens").withColumn("valid_to", F.lead("valid_from").over(in_time)))
        stored = self.read().join(keys, self.key, "left_semi").select(*worked_out.columns)
        changed = checkpointed(worked_out.exceptAll(stored).select(self.key).union(
            stored.exceptAll(worked_out).select(self.key)).distinct())
        rows = worked_out.join(changed, self.key, "left_semi").select(*self.read().columns)
        self.state.update(version, rows, lambda both: both.join(changed, self.key, "left_anti").union(rows))
