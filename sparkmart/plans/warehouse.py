"""A warehouse that lasts: each scheduled run loads, syncs and updates a model where the last one left off.

Everything lies under one folder. A run adds to the replica logs, folds its changes into the resolved
replicas, and recomputes the model only for users that those changes touch. What a run writes goes by
its number, and it counts once its audit rows are there; so a run that broke off is simply run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import mirror, resolve
from sparkmart.operators.models import conformed_columns
from sparkmart.plans.common import Replication, utc
from sparkmart.plans.replication import BOOKINGS, USERS
from sparkmart.session import checkpointed, run_folder
from sparkmart.sources.tables import bucket_count, table_path
from sparkmart.spec import DELETED
from sparkmart.streaming.versioned import KeyedState

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = ("warehouse_weekly_runs",)

AUDIT = "run int, table string, rows bigint, until timestamp, folder string"


def user_measures() -> dict[str, Column]:
    """What the model says of each user, over the user's live bookings."""
    return {"n_bookings": F.count("booking_id"), "last_ts": F.max("ts")}


@dataclass(frozen=True)
class ModelSettings:
    """How a run updates the model.

    ``measures`` always has ``n_bookings``. If the others differ from the stored columns,
    ``on_schema_change`` says what happens: ``ignore``, ``fail``, ``append_new_columns`` or
    ``sync_all_columns``. Rows that a run doesn't touch have null in new columns until a
    ``full_refresh``, which writes every row anew.
    """

    measures: dict[str, Column] = field(default_factory=user_measures)
    on_schema_change: str = "ignore"
    full_refresh: bool = False


class Warehouse:
    """Replicas, model and audit of one data folder's tables, under ``root``."""

    def __init__(self, rep: Replication, root: str):
        self.rep, self.spark, self.root = rep, rep.spark, root.rstrip("/")
        buckets = bucket_count(self.spark, table_path(rep.base_dir, "change_feed"))
        self.replicas = {name: KeyedState(self.spark, f"{self.root}/current/{name}", rep.keys(name), buckets)
                         for name in (USERS, BOOKINGS)}
        self.model = KeyedState(self.spark, f"{self.root}/user_bookings", ["user_id"], buckets)

    def audit(self) -> DataFrame:
        """Rows that each run wrote to each table, and the arrival time up to which it took changes."""
        try:
            return self.spark.read.schema(AUDIT).parquet(f"{self.root}/audit")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], AUDIT)

    def log(self, table: str) -> DataFrame:
        """All that runs added to a replica's log or to the ``quarantine``."""
        found = self.audit().where((F.col("table") == table) & F.col("folder").isNotNull()).select("folder")
        return self.spark.read.parquet(*[r[0] for r in found.collect()])

    def load(self, settings: ModelSettings | None = None) -> None:
        """The first run: initial snapshots of users and bookings, and the model over them."""
        self._run(1, {name: self.rep.snapshot(name) for name in (USERS, BOOKINGS)}, None,
                  settings or ModelSettings())

    def sync(self, until: datetime | None = None, settings: ModelSettings | None = None) -> None:
        """A later run: changes that arrived before ``until`` and that no run took; by default all."""
        last = self.audit().agg(F.max("run"), F.max("until")).first()
        feed = self.rep.feed
        if last[1] is not None:
            feed = feed.where(F.col("synced_at") >= F.lit(last[1]))
        if until is None:
            newest = feed.agg(F.max("synced_at")).first()[0]
            until = newest + timedelta(microseconds=1) if newest else last[1]
        if until is not None:
            feed = feed.where(F.col("synced_at") < F.lit(until))
        staged = mirror.stage(self.rep, feed, run_folder(self.spark, "warehouse-stage"))
        rows = {m.destination_table: mirror.destination_rows(staged, m.destination_table)
                for m in self.rep.mappings}
        self._run(last[0] + 1, rows | {"quarantine": mirror.quarantine_rows(staged)}, until,
                  settings or ModelSettings())

    def _run(self, run: int, rows: dict[str, DataFrame], until: datetime | None,
             settings: ModelSettings) -> None:
        folders = {table: f"{self.root}/log/{table}/{run}-{uuid.uuid4().hex[:12]}" for table in rows}
        for table, folder in folders.items():
            rows[table].write.parquet(folder)
        added = {table: self.spark.read.parquet(folder) for table, folder in folders.items()}
        for name, state in self.replicas.items():
            state.update(run, added[name], lambda stored, keys=state.keys: resolve.latest(stored, keys))
        self._update_model(run, added, settings)
        added["user_bookings"] = self.model.read(run).where(F.col("run") == run)
        audit = [(run, table, found.count(), until, folders.get(table)) for table, found in added.items()]
        # One file, so all of a run's audit rows appear at once.
        self.spark.createDataFrame(audit, AUDIT).coalesce(1).write.mode("append").parquet(f"{self.root}/audit")

    def touched_users(self, run: int, added: dict[str, DataFrame]) -> DataFrame:
        """Users that a run changed, and those who own or owned a booking that it changed."""
        bookings = added[BOOKINGS].select("booking_id", "user_id")
        state = self.replicas[BOOKINGS]
        before = state.rows_of(bookings, state.latest(below=run))
        return added[USERS].select("user_id").union(bookings.select("user_id")).union(
            before.select("user_id")).where(F.col("user_id").isNotNull()).distinct()

    def _update_model(self, run: int, added: dict[str, DataFrame], settings: ModelSettings) -> None:
        """Write the model's rows that are new or changed, and drop those of users no longer live."""
        users, bookings = (self.replicas[name].read(run).where(F.col(DELETED) == 0) for name in (USERS, BOOKINGS))
        before = self.model.latest(below=run)
        afresh = before is None or settings.full_refresh
        everyone = users.select("user_id", F.lit(True).alias("live"))
        if afresh:
            asked = everyone
        else:
            touched = checkpointed(self.touched_users(run, added))
            bookings = bookings.join(touched, "user_id", "left_semi")
            asked = touched.join(everyone, "user_id", "left")
        totals = bookings.groupBy("user_id").agg(*[m.alias(name) for name, m in settings.measures.items()])
        # A user who is gone has no number of bookings.
        number = F.when(F.col("live"), F.coalesce("n_bookings", F.lit(0).cast("long")))
        fresh = asked.join(totals, "user_id", "left").withColumn("n_bookings", number).select(
            "user_id", *settings.measures, F.lit(run).alias("run"))
        if not afresh:
            _, fresh = conformed_columns(self.model.read(before), fresh, settings.on_schema_change)
        measures = [c for c in fresh.columns if c not in ("user_id", "run")]

        def merged(rows: DataFrame) -> DataFrame:
            row = F.struct("run", *measures)
            both = rows.groupBy("user_id").agg(F.max(F.when(F.col("run") < run, row)).alias("old"),
                                               F.max(F.when(F.col("run") == run, row)).alias("new"))
            same = F.struct(*[F.col(f"old.{m}") for m in measures]).eqNullSafe(
                F.struct(*[F.col(f"new.{m}") for m in measures]))
            stays = F.col("new").isNull() | (F.col("old").isNotNull() & same)
            return both.select("user_id", F.when(stays, F.col("old")).otherwise(F.col("new")).alias("row")).select(
                "user_id", "row.*").where(F.col("n_bookings").isNotNull()).select(*fresh.columns)

        self.model.update(run, fresh, merged, new_columns=True, afresh=afresh)


#: Arrival times up to which the weekly runs take changes; the last one takes the rest.
WEEKS = (utc("2025-03-08 00:00:00"), utc("2025-03-16 00:00:00"), utc("2025-03-24 00:00:00"), None)


def warehouse_weekly_runs(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Bookings and latest service time of each live user, kept by a load and four weekly runs.

    ``run`` is the number of the run that last wrote a row. With a ``root`` that earlier runs filled,
    the next runs go on from there.
    """
    warehouse = Warehouse(Replication(spark, base_dir), root or run_folder(spark, "warehouse"))
    if warehouse.audit().isEmpty():
        warehouse.load()
    for until in WEEKS:
        warehouse.sync(until)
    return warehouse.model.read().select("user_id", "n_bookings", "last_ts", "run")
