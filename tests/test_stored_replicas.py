"""Jobs that share a store, and what they leave in it."""

import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from sparkmart.functions import apply_masking
from sparkmart.operators import models, resolve
from sparkmart.operators.conform import conform
from sparkmart.plans import models as model_jobs
from sparkmart.plans import replication, storage
from sparkmart.plans.common import Replication
from sparkmart.sources.store import TableStore
from sparkmart.sources.tables import read_table
from sparkmart.spec import DeclaredColumn, Declaration, warehouse_type


def test_compaction_keeps_current_state(spark, sf0001):
    rep, store = Replication(spark, sf0001), TableStore(spark)
    before = spark_rows(replication.users_current(spark, sf0001))[1]
    first = spark_rows(replication.replica_compaction(spark, sf0001, store))[1]
    keys = rep.keys("app_users")
    log = store.read("app_users")
    assert log.count() == log.select(*keys).distinct().count()
    assert_same_rows(spark_rows(resolve.current(log, keys).select(
        *replication.users_current(spark, sf0001).columns))[1], before, "current")
    # A change that is older than the stored row arrives late, and loses.
    late = log.limit(1).withColumn("_version", F.lit(-1).cast("bigint")).withColumn("username", F.lit("late"))
    store.append("app_users", spark.createDataFrame(late.collect(), late.schema))
    assert_same_rows(spark_rows(replication.replica_compaction(spark, sf0001, store))[1], first, "again")


def live_count(df):
    return df.where("_is_deleted = 0").count()


def test_reload_twice_changes_nothing(spark, sf0001):
    store = TableStore(spark)
    first = spark_rows(storage.bookings_reload(spark, sf0001, store))[1]
    assert_same_rows(spark_rows(storage.bookings_reload(spark, sf0001, store))[1], first, "reload")


def test_a_slice_without_rows_is_emptied(spark):
    store = TableStore(spark)
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "v long, slice int")
    models.build_slices(store, "sliced", rows)
    found = models.build_slices(store, "sliced", rows.where("v = 3"), slices=[1, 2])
    assert sorted(r["v"] for r in found.collect()) == [1, 3]


@pytest.mark.parametrize("mode, columns", [("ignore", ["k", "lost"]), ("append_new_columns", ["k", "lost", "new"]),
                                           ("sync_all_columns", ["k", "new"])])
def test_source_that_lost_a_column(spark, mode, columns):
    store = TableStore(spark)
    store.replace("m", spark.createDataFrame([(1, "a"), (2, "b")], "k long, lost string"))
    new = spark.createDataFrame([(2, 5)], "k long, new int")
    found = models.incremental_upsert(store, "m", new, ["k"], mode)
    assert found.columns == columns
    full = {1: {"lost": "a", "new": None}, 2: {"lost": None, "new": 5}}
    assert {r["k"]: {c: r[c] for c in columns[1:]} for r in found.collect()} == {
        k: {c: v[c] for c in columns[1:]} for k, v in full.items()}


def test_upsert_again_and_full_refresh(spark):
    store = TableStore(spark)
    source = {"rows": [(1, "a"), (2, "b")]}
    project = [model_jobs.Model("m", lambda m: spark.createDataFrame(source["rows"], "k long, v string"),
                                "incremental", unique_key=("k",))]

    def run(**settings):
        model_jobs.run_models(spark, project, {"m"}, store, "r", **settings)
        return sorted(map(tuple, store.read("m").collect()))

    assert run() == run() == [(1, "a"), (2, "b")]
    source["rows"] = [(2, "c")]
    assert run() == [(1, "a"), (2, "c")]
    assert run(full_refresh=True) == [(2, "c")]


def test_masks_refuse_undeclared_columns(spark):
    df = spark.createDataFrame([("x", "123", 1)], "name string, ssn string, _version long")
    with pytest.raises(ValueError, match="ssn"):
        apply_masking(df, {"name": None})
    assert apply_masking(df.drop("ssn"), {"name": "static_mask"}).first()["_version"] == 1


def test_unsigned_values_stay_in_range(spark):
    table = Declaration("t", (DeclaredColumn("k", "Int64", False, 1), DeclaredColumn("u", "UInt8", True, 2)))
    df = spark.createDataFrame([(1, "255"), (2, "300"), (3, "-5"), (4, None)], "k long, u string")
    accepted, rejects = conform(df, table, "k")
    assert [r["k"] for r in accepted.orderBy("k").collect()] == [1, 4]
    assert sorted(r["value"] for r in rejects.collect()) == ["-5", "300"]


@pytest.mark.parametrize("text, spark_type", [
    ("Map(String, Array(Int32))", "map<string,array<int>>"), ("Tuple(Int8, String)", "struct<1:tinyint,2:string>"),
    ("Tuple(a Int8, b Nullable(Decimal(10, 2)))", "struct<a:tinyint,b:decimal(10,2)>"),
    ("Nested(a Int64, b String)", "array<struct<a:bigint,b:string>>"), ("JSON", "variant"),
    ("Variant(Int64, String)", "variant"),
])
def test_nested_types(text, spark_type):
    assert warehouse_type(text).simpleString() == spark_type
