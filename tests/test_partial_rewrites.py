"""Upserts and deletes rewrite only the parts of a table that they touch."""

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import models
from sparkmart.operators.resolve import BUCKET, key_bucket
from sparkmart.sources.store import TableStore


def files(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def store(spark):
    made = TableStore(spark)
    models.replace_in_buckets(made, "m", spark.range(400).select("id", F.lit("old").alias("v")), ["id"], 16)
    return made


def test_upsert_keeps_the_files_of_other_buckets(spark, store):
    before = store.read("m")
    new = spark.createDataFrame([(3, "new"), (900, "new"), (None, "none")], "id int, v string")
    hit = spark.createDataFrame([(3,), (900,), (None,)], "id long").select(key_bucket(["id"], 16))
    hit = sorted({r[0] for r in hit.collect()})
    untouched = files(before.where(~F.col(BUCKET).isin(hit)))
    expected = sorted([*((i, "old") for i in range(400) if i != 3), (3, "new"), (900, "new"), (None, "none")], key=str)
    for _ in range(2):
        assert rows(models.incremental_upsert(store, "m", new, ["id"])) == expected
        assert files(store.read("m").where(~F.col(BUCKET).isin(hit))) == untouched
    assert len(hit) < 16


def test_columns_that_come_and_go(spark, store):
    new = spark.createDataFrame([(1, "new", 7)], "id long, v string, extra int")
    out = models.incremental_upsert(store, "m", new, ["id"], "append_new_columns")
    assert out.columns == ["id", "v", "extra"]
    assert rows(out.where("id < 3")) == [(0, "old", None), (1, "new", 7), (2, "old", None)]
    out = models.incremental_upsert(store, "m", new.drop("v"), ["id"], "sync_all_columns")
    assert out.columns == ["id", "extra"] and out.count() == 400
    again = models.incremental_upsert(store, "m", new.drop("v").withColumn("id", F.lit(5000).cast("long")), ["id"])
    assert again.count() == 401


def test_no_new_rows_change_nothing(spark, store):
    before = files(store.read("m"))
    assert models.incremental_upsert(store, "m", store.read("m").drop(BUCKET).limit(0), ["id"]).count() == 400
    assert files(store.read("m")) == before


def test_delete_keeps_the_files_of_other_parts(spark):
    store = TableStore(spark)
    data = spark.range(100).select("id", F.when(F.col("id") % 10 > 0, F.col("id")).alias("x"), (F.col("id") % 4).alias("part"))
    store.replace("d", data, partition_by=["part"])
    kept = files(store.read("d").where("part <> 1"))
    for _ in range(2):
        out = models.delete_where(store, "d", (F.col("x") > 50) & (F.col("part") == 1), "part")
        assert sorted(r["id"] for r in out.collect()) == [i for i in range(100) if not (i % 4 == 1 and i % 10 and i > 50)]
        assert files(out.where("part <> 1")) == kept
    out = models.delete_where(store, "d", F.col("part") == 1, "part")
    assert out.count() == 75
