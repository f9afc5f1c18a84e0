"""Histories kept by comparing extracts, and values as they stood at an earlier place."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from sparkmart.operators.extracts import ExtractHistory
from sparkmart.operators.sequence import last_known_value
from sparkmart.plans import feed, replication, serving
from sparkmart.plans import models as model_jobs
from sparkmart.plans.common import utc


EXTRACTS = {  # day: rows of (key, value, day again)
    1: [(1, "a", 1), (2, None, 1), (3, "c", 1)],
    2: [(1, "b", 2), (2, None, 2), (4, "d", 2), (None, "x", 2)],
    3: [(1, "a", 3), (3, "c", 3), (4, "e", 3), (5, None, 3)],
}
HISTORY = [(1, "a", 1, 1, 2), (1, "b", 2, 2, 3), (1, "a", 3, 3, None), (2, None, 1, 1, None),
           (3, "c", 1, 1, None), (4, "d", 2, 2, 3), (4, "e", 3, 3, None), (5, None, 3, 3, None)]


@pytest.mark.parametrize("days", [(1, 2, 3), (1, 3, 2), (2, 1, 3), (2, 3, 1), (3, 1, 2), (3, 2, 1), (2, 2, 1, 3, 1)])
def test_extracts_in_any_order_give_one_history(spark, tmp_path, days):
    for day in days:  # Opened again for each extract, as by separate runs.
        history = ExtractHistory(spark, str(tmp_path), "k", ["v"], buckets=3)
        history.add(spark.createDataFrame(EXTRACTS[day], "k long, v string, seen int"), utc(f"2025-01-0{day} 00:00:00"))
    found = [(r["k"], r["v"], r["seen"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
             for r in history.read().collect()]
    assert sorted(found, key=str) == sorted(HISTORY, key=str)


def test_history_of_bookings_survives_a_second_run(spark, sf0001, tmp_path):
    first = spark_rows(model_jobs.bookings_extract_history(spark, sf0001, str(tmp_path)))[1]
    files = sorted(p for p in (tmp_path / "history").rglob("*.parquet"))
    assert spark_rows(model_jobs.bookings_extract_history(spark, sf0001, str(tmp_path)))[1] == first
    assert sorted((tmp_path / "history").rglob("*.parquet")) == files


def test_an_extract_rewrites_only_buckets_with_changes(spark, tmp_path):
    history = ExtractHistory(spark, str(tmp_path), "k", ["v"], buckets=40)
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit("a").alias("v"))
    history.add(rows, utc("2025-01-05 00:00:00"))
    before = {p: p.stat().st_mtime for p in tmp_path.glob("history/data/**/*.parquet")}
    history.add(rows.withColumn("v", F.when(F.col("k") == 7, "b").otherwise("a")), utc("2025-01-06 00:00:00"))
    history.add(rows.where("k = 8").withColumn("v", F.lit("z")), utc("2025-01-04 00:00:00"))
    after = {p: p.stat().st_mtime for p in tmp_path.glob("history/data/**/*.parquet")}
    assert before.items() <= after.items() and len(after) == len(before) + 2 and history.read().count() == 502


@pytest.mark.parametrize("slices", [1, 7])
def test_last_known_value_of_a_hot_key(spark, slices):
    rows = [(i % 50 == 0, i, i if i % 9 == 0 else None) for i in range(1, 400)]
    df = spark.createDataFrame([(1 if rare else 0, i, v) for rare, i, v in rows], "k int, at int, v int")
    found = {r["at"]: r["last"] for r in last_known_value(df, ["k"], "at", F.col("v"), "last", slices).collect()}
    assert found == {i: max((j for r, j, v in rows if r == rare and j < i and v), default=None)
                     for rare, i, _ in rows}


def test_booking_versions_with_their_users(spark, sf0001):
    rep = replication.Replication(spark, sf0001)
    users = {}
    for r in replication.users_history(spark, sf0001).collect():
        users.setdefault(r["user_id"], []).append((r["_version"], r["_is_deleted"], r["country"]))
    found = model_jobs.bookings_history_with_users(spark, sf0001).collect()
    for r in found:
        known = [u for u in users.get(r["user_id"], []) if u[0] <= r["_version"]] if r["user_id"] is not None else []
        version, deleted, country = max(known, default=(None, 1, None), key=lambda u: u[0])
        assert (r["user_version"], r["user_live"]) == (version, deleted == 0)
        assert r["country"] == (country if deleted == 0 else None)
    assert len(found) > rep.source_table("bookings").count()


def test_user_documents_hold_all_bookings(spark, sf0001):
    bookings = {}
    for r in replication.bookings_current(spark, sf0001).collect():
        bookings.setdefault(r["user_id"], []).append((r["booking_id"], r["ts"], r["amount"], r["status"]))
    found = serving.user_documents(spark, sf0001).collect()
    for r in found:
        own = sorted(bookings.get(r["user_id"], []), key=lambda b: b[0])
        assert [tuple(b) for b in r["bookings"]] == own
        assert r["by_status"] == Counter(b[3] for b in own if b[3] is not None)
    assert len(found) == replication.users_current(spark, sf0001).count()


def test_stale_time_counts_once(spark, sf0001):
    late, spans = {}, {}
    for r in replication.Replication(spark, sf0001).log("bookings", extra=["commit_ts", "before", "after", "op"]).collect():
        change = (r["_version"], r["op"], r["before"], r["after"], r["commit_ts"])
        late[change] = min(r["_synced_at"], late.get(change, r["_synced_at"]))
    for (*_, commit), arrival in late.items():
        if (arrival - commit).total_seconds() > 3600:
            spans.setdefault(commit.date(), []).append((commit, arrival))
    found = {r["day"]: r for r in feed.bookings_late_changes(spark, sf0001).where(
        "destination_table = 'bookings'").collect()}
    assert {d: r["late_changes"] for d, r in found.items() if r["late_changes"]} == {
        d: len(s) for d, s in spans.items()}
    total, end = 0.0, None
    for a, b in sorted(s for day in spans.values() for s in day):
        total += max(0.0, (b - max(a, end or a)).total_seconds())
        end = max(b, end or b)
    assert sum(r["stale_s"] for r in found.values()) == pytest.approx(total)
