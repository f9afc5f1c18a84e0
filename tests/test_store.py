"""Table store: append by name, all or nothing; replace and truncate; partition overwrites."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkmart.sources import sorted_store
from sparkmart.sources.store import TableStore


def test_append_matches_by_name_and_is_all_or_nothing(spark):
    store = TableStore(spark)
    store.replace("t", spark.createDataFrame([(1, "a")], "id long, s string"))
    store.append("t", spark.createDataFrame([("b", 2, "extra")], "s string, id long, x string"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(Exception):
        # The value cannot be stored as a long, so the whole batch is refused.
        store.append("t", spark.createDataFrame([("c", "3"), ("d", "not a number")], "s string, id string"))
    assert store.read("t").count() == 2
    with pytest.raises(ValueError, match="lacks"):
        store.append("t", spark.createDataFrame([("e",)], "s string"))


def test_replace_reading_itself_and_truncate(spark):
    store = TableStore(spark)
    store.replace("t", spark.createDataFrame([(1,), (2,), (3,)], "id long"))
    store.replace("t", store.read("t").where("id > 1"))
    assert sorted(r.id for r in store.read("t").collect()) == [2, 3]
    store.truncate("t")
    assert store.read("t").count() == 0
    assert store.create_if_absent("t", spark.createDataFrame([(9,)], "id long")).count() == 0


def test_failed_replace_leaves_old_contents(spark):
    store = TableStore(spark)
    store.replace("t", spark.createDataFrame([(1,)], "id long"))
    bad = spark.createDataFrame([("x",)], "v string").selectExpr("cast(v as long) as id")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert [r.id for r in store.read("t").collect()] == [1]


def test_partition_overwrite_replaces_only_given_partitions(spark):
    store = TableStore(spark)
    store.overwrite_partitions("p", spark.createDataFrame([(1, 0), (2, 1)], "n long, slice int"), ["slice"])
    store.overwrite_partitions("p", spark.createDataFrame([(5, 1)], "n long, slice int"), ["slice"])
    assert sorted(tuple(r) for r in store.read("p").select("slice", "n").collect()) == [(0, 1), (1, 5)]


def test_clustered_store_skips_files_on_either_key(spark, tmp_path):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 50 > 0, F.pmod(F.hash("id"), F.lit(5_000)).cast("long")).alias("user"),
        F.timestamp_seconds(F.pmod(F.hash("id", F.lit(1)), F.lit(9_000_000))).cast("timestamp_ntz").alias("ts"))
    folder = str(tmp_path / "c")
    sorted_store.write_clustered(rows, ["user", "ts"], folder, rows_per_file=320)
    stored = spark.read.parquet(folder)
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    files = stored.groupBy(F.input_file_name()).agg(*[f(c) for c in ("user", "ts") for f in (F.min, F.max)]).collect()
    assert len(files) > 50
    first, last = datetime(1970, 2, 1), datetime(1970, 2, 3)
    for hit in (sum(f[1] is not None and f[1] <= 2_500 <= f[2] for f in files),
                sum(f[3] <= last and first <= f[4] for f in files)):
        assert hit <= len(files) / 3
