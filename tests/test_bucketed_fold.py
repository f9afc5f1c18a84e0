"""Folding batches into bucketed stored state rewrites only the touched buckets."""

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.operators import resolve
from sparkmart.sources.store import TableStore

SCHEMA = "id long, v string, _version long, _is_deleted tinyint, _synced_at timestamp"
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def rows(spark, data):
    return spark.createDataFrame([(i, v, ver, d, T0) for i, v, ver, d in data], SCHEMA)


def test_fold_equals_whole_log_and_keeps_untouched_buckets(spark):
    store = TableStore(spark)
    initial = rows(spark, [(k, "a", 0, 0) for k in range(100)])
    store.replace("state", resolve.latest(initial, ["id"]).withColumn(
        resolve.BUCKET, resolve.key_bucket(["id"], 16)), partition_by=[resolve.BUCKET])
    before = locations(spark, store)
    batch1 = rows(spark, [(3, "b", 5, 0), (7, None, 6, 1), (3, "old", 1, 0), (200, "new", 7, 0)])
    batch2 = rows(spark, [(7, "back", 9, 0), (3, "b", 5, 0)])
    resolve.fold_into_store(store, "state", batch1, ["id"], 16)
    state = resolve.fold_into_store(store, "state", batch2, ["id"], 16)
    everything = initial.unionByName(batch1).unionByName(batch2)
    expected = sorted(tuple(r) for r in resolve.latest(everything, ["id"])
                      .select("id", "v", "_version", "_is_deleted").collect())
    got = sorted(tuple(r) for r in state.select("id", "v", "_version", "_is_deleted").collect())
    assert got == expected
    touched = {r[0] for r in batch1.unionByName(batch2).select(
        resolve.key_bucket(["id"], 16)).distinct().collect()}
    after = locations(spark, store)
    assert set(after) == set(before) | touched
    assert all(after[b] == before[b] for b in before if b not in touched)
    assert all(after[b] != before.get(b) for b in touched)
    assert state.where(F.col("id") == 200).count() == 1


def locations(spark, store):
    out = {}
    for (part,) in spark.sql(f"SHOW PARTITIONS {store.qualified('state')}").collect():
        bucket = int(part.split("=", 1)[1])
        desc = spark.sql(f"DESCRIBE TABLE EXTENDED {store.qualified('state')} "
                         f"PARTITION ({resolve.BUCKET}={bucket})").collect()
        out[bucket] = next(r.data_type for r in desc if r.col_name == "Location")
    return out
