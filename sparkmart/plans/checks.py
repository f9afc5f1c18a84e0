"""Check jobs: contracts, data tests over the current replicas, and source freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import checks, mirror, resolve
from sparkmart.plans.common import Replication, instant, utc
from sparkmart.plans.replication import BOOKINGS, USERS, typed_bookings
from sparkmart.session import checkpointed
from sparkmart.sources.tables import read_table
from sparkmart.spec import SYNCED_AT

# Booking statuses the data tests accept.
ACCEPTED_STATUSES = ["confirmed", "pending", "cancelled", "refunded"]

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = (
    "contract_violations",
    "quality_test_run",
    "source_freshness",
)


def contract_violations(spark: SparkSession, base_dir: str, tables=("app_users", "bookings")) -> DataFrame:
    """Per declared column of each table: present, type matches, and null violations."""
    rep = Replication(spark, base_dir)
    rows = []
    for table in tables:
        report = checks.contract_report(read_table(spark, base_dir, table), rep.declaration(table))
        rows.extend((table, *r) for r in report)
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, "
                                       "type_ok boolean, null_violations bigint")


def quality_test_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the data tests over the current users and bookings; every failing row is returned.

    Current state is resolved once and stored with the tested columns only; all tests read that.
    """
    rep = Replication(spark, base_dir)
    users = checkpointed(resolve.current(rep.candidates(USERS), rep.keys(USERS))
                         .select("user_id", "username"))
    bookings = checkpointed(typed_bookings(resolve.current(rep.candidates(BOOKINGS), rep.keys(BOOKINGS)))
                            .select("booking_id", "user_id", "status", "amount"))
    tests = {
        "not_null_user_id": checks.not_null(bookings, "user_id", "booking_id"),
        "unique_username": checks.unique(users, "username", "user_id"),
        "accepted_status": checks.accepted_values(bookings, "status", ACCEPTED_STATUSES, "booking_id"),
        "relationship_user": checks.relationship(bookings, "user_id", users, "user_id", "booking_id"),
        "positive_amount": checks.predicate(bookings, F.col("amount") < 0, "amount", "booking_id"),
    }
    out = None
    for name, failing in tests.items():
        part = failing.select(F.lit(name).alias("test"), "row_key", "value")
        out = part if out is None else out.unionByName(part)
    return out


def source_freshness(spark: SparkSession, base_dir: str,
                     as_of: datetime = utc("2025-03-31 06:00:00"),
                     warn_after: int = 43_200, error_after: int = 86_400) -> DataFrame:
    """Age of each replica's newest loaded row at ``as_of`` against warn and error limits.

    One pass over the feed gives every replica's newest arrival up to ``as_of``; a snapshot
    counts as loaded at its load time when its source has rows.
    """
    rep = Replication(spark, base_dir)
    cut = instant(as_of)
    routed = mirror.route(rep.feed, rep.mappings).where(F.col("reason").isNull())
    loads = routed.select("destination_table", F.col("synced_at").alias(SYNCED_AT))
    for m in rep.mappings:
        if rep.has_snapshot(m.destination_table):
            snap = rep.source_table(m.destination_table).limit(1).select(
                F.lit(m.destination_table).alias("destination_table"),
                instant(rep.load_time).alias(SYNCED_AT))
            loads = loads.unionByName(snap)
    newest = (loads.where(F.col(SYNCED_AT) <= cut).groupBy("destination_table")
              .agg(F.max(SYNCED_AT).alias("loaded_at")))
    tables = rep.mirror_table.select("destination_table").distinct()
    out = tables.join(newest, "destination_table", "left")
    age = F.floor((F.unix_micros(cut) - F.unix_micros(F.col("loaded_at"))) / F.lit(1_000_000))
    return out.select("destination_table", "loaded_at", age.cast("bigint").alias("age_seconds"),
                      checks.freshness_status(age, warn_after, error_after).alias("status"))
