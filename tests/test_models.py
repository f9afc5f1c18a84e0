"""Incremental models equal full refreshes; schema-change modes; type-2 intervals."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import models
from sparkmart.plans import models as models_jobs
from sparkmart.sources.store import TableStore

SCHEMA = "id long, v string, m timestamp_ntz"
D = dt.datetime(2025, 1, 1)


def rows(spark, data, schema=SCHEMA):
    return spark.createDataFrame(data, schema)


def test_upsert_replaces_whole_keys_and_is_repeatable(spark):
    store = TableStore(spark)
    store.replace("m", rows(spark, [(1, "a", D), (2, "b", D)]))
    new = models.latest_by(rows(spark, [(2, "B", D), (2, "B", D), (3, "c", D),
                                        (2, "older", D - dt.timedelta(days=1))]), ["id"], "m")
    for _ in range(2):
        out = models.incremental_upsert(store, "m", new, ["id"])
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_append_past_high_water_mark(spark):
    store = TableStore(spark)
    models.incremental_append(store, "a", rows(spark, [(1, "a", D)]), "m")
    later = rows(spark, [(2, "b", D + dt.timedelta(days=1)), (3, "late", D)])
    for _ in range(2):
        out = models.incremental_append(store, "a", later, "m")
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_schema_change_modes(spark):
    new = rows(spark, [(2, "B", D, "web")], SCHEMA + ", channel string")
    for mode, expected_cols in [("ignore", ["id", "v", "m"]),
                                ("append_new_columns", ["id", "v", "m", "channel"]),
                                ("sync_all_columns", ["id", "v", "m", "channel"])]:
        store = TableStore(spark)
        store.replace("m", rows(spark, [(1, "a", D)]))
        out = models.incremental_upsert(store, "m", new, ["id"], on_schema_change=mode)
        assert out.columns == expected_cols
        assert out.count() == 2
    store = TableStore(spark)
    store.replace("m", rows(spark, [(1, "a", D)]))
    with pytest.raises(models.SchemaChangeError):
        models.incremental_upsert(store, "m", new, ["id"], on_schema_change="fail")
    assert store.read("m").columns == ["id", "v", "m"]


def test_slices_rebuilt_in_any_order_equal_one_build(spark):
    data = spark.createDataFrame([(D + dt.timedelta(days=d),) for d in range(0, 30, 2)], "ts timestamp_ntz")
    daily = (data.select(F.to_date("ts").alias("day"), models.range_slice(F.col("ts"), D, 7).alias("slice"))
             .groupBy("day", "slice").count())
    one, parts = TableStore(spark), TableStore(spark)
    models.build_slices(one, "d", daily)
    for k in [3, 0, 2, 1, 4, 2]:
        models.build_slices(parts, "d", daily, slices=[k])
    def stored(s):
        return sorted(tuple(r) for r in s.read("d").select("day", "slice", "count").collect())
    assert stored(one) == stored(parts)


def test_history_intervals(spark):
    def t(h):
        return dt.datetime(2025, 3, 1, h)
    hist = spark.createDataFrame(
        [(1, 0, 0, t(0), "a"), (1, 1, 0, t(1), "a"), (1, 2, 0, t(2), "b"), (1, 3, 1, t(3), None),
         (1, 4, 0, t(4), "b")],
        "id long, v long, del int, start timestamp_ntz, name string")
    out = models.history_intervals(hist, ["id"], ["name"], "v", "del", "start").orderBy("from_version").collect()
    assert [(r.from_version, r.valid_from, r.valid_to, r.name, r.is_current) for r in out] == [
        (0, t(0), t(2), "a", False), (2, t(2), t(3), "b", False), (4, t(4), None, "b", True)]


def test_a_booking_that_moves_rebuilds_two_slices(spark, sf0001):
    store = TableStore(spark)
    models_jobs.bookings_changed_slices(spark, sf0001, store)
    before = {r["slice"]: r["file"] for r in slice_files(store)}
    stored = store.read("bookings_model")
    one = stored.where("ts between '2024-08-01' and '2024-12-01'").orderBy("booking_id").limit(1)
    moved = one.withColumn("ts", F.col("ts") + F.expr("interval 30 days"))
    moved = spark.createDataFrame(moved.collect(), stored.schema)
    found = models_jobs.bookings_changed_slices(spark, sf0001, store, moved)
    after = {r["slice"]: r["file"] for r in slice_files(store)}
    assert len({s for s in before.keys() | after.keys() if before.get(s) != after.get(s)}) == 2
    rows = store.read("bookings_model").where("ts >= '2024-05-01' and ts < '2025-05-01'")
    assert found.agg(F.sum("n")).first()[0] == rows.count()
    models_jobs.bookings_changed_slices(spark, sf0001, store, moved)
    assert {r["slice"]: r["file"] for r in slice_files(store)} == after


def slice_files(store):
    files = store.read("bookings_daily").select("slice", F.input_file_name().alias("file"))
    return files.groupBy("slice").agg(F.array_sort(F.collect_set("file")).alias("file")).collect()
