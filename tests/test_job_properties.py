"""Properties the jobs promise, checked on the sf0.01 tables."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from sparkmart.functions import utc_date
from sparkmart.operators import changes, heavy
from sparkmart.operators.checks import ContractViolation, enforce_contract

from sparkmart.plans import checks, feed, metrics, models, replication, storage
from sparkmart.plans.common import Replication
from sparkmart.sources import sorted_store
from sparkmart.sources.tables import read_table


def test_apply_batch_equals_whole_log(spark, sf001):
    got = replication.bookings_apply_batch(spark, sf001)
    expected = replication.bookings_state(Replication(spark, sf001))
    assert_same_rows(spark_rows(got)[1], spark_rows(expected.select(*got.columns))[1], "apply")


def test_resync_live_rows_equal_current_state(spark, sf001):
    resynced = replication.users_resync(spark, sf001).where("_is_deleted = 0")
    cols = ["user_id", "username", "email", "age", "country", "created_at", "modified_at"]
    current = replication.users_current(spark, sf001)
    assert_same_rows(spark_rows(resynced.select(*cols))[1], spark_rows(current.select(*cols))[1], "resync")


def test_sorted_store_files_have_disjoint_ascending_ranges(spark, sf001, tmp_path):
    folder = str(tmp_path / "sorted")
    bookings = read_table(spark, sf001, "bookings")
    sorted_store.write_sorted(bookings, ["booking_id"], folder, rows_per_file=700)
    ranges = []
    for f in sorted(tmp_path.joinpath("sorted").glob("*.parquet")):
        col = pq.read_table(f, columns=["booking_id"]).column(0).to_pylist()
        ranges.append((min(col), max(col)))
    ranges.sort()
    assert len(ranges) >= 4
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    lo, hi = ranges[1]
    part = sorted_store.read_range(spark, folder, "booking_id", lo, hi)
    assert part.count() == bookings.where(F.col("booking_id").between(lo, hi)).count()


def test_contract_violations_flag_amount_and_display_name(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in checks.contract_violations(spark, sf001).collect()}
    assert rows[("bookings", "amount")].type_ok is False
    assert rows[("app_users", "display_name")].present is False
    assert rows[("app_users", "user_id")].type_ok is True


def test_generated_users_are_deterministic_and_complete(spark, sf001):
    a = models.generate_users(spark, sf001, n=500)
    b = models.generate_users(spark, sf001, n=500).repartition(7)
    assert_same_rows(spark_rows(a)[1], spark_rows(b)[1], "same parameters")
    assert a.select("user_id").distinct().count() == 500
    assert a.where(F.col("username").isNull() | F.col("created_at").isNull()).count() == 0
    assert a.where(F.col("country") != "NL").count() == 0
    c = models.generate_users(spark, sf001, n=500, seed=1)
    assert spark_rows(a)[1] != spark_rows(c)[1]


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.container: r for r in metrics.approx_memory_quantiles(spark, sf001).collect()}
    samples = (read_table(spark, sf001, "metric_samples")
               .where((F.col("metric") == "memory_rss_bytes") & F.col("value").isNotNull())
               .dropDuplicates(["container", "metric", "ts"]))
    for container, row in got.items():
        values = sorted(r.value for r in samples.where(F.col("container") == container).collect())
        n = len(values)
        assert row.n == n
        for q, v in [(0.5, row.p50_bytes), (0.95, row.p95_bytes), (0.99, row.p99_bytes)]:
            k, slack = math.ceil(q * n), math.ceil(0.01 * n)
            lo, hi = values[max(1, k - slack) - 1], values[min(n, k + slack) - 1]
            assert lo <= v <= hi


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.day: r.users for r in feed.approx_distinct_bookers_daily(spark, sf001).collect()}
    f = read_table(spark, sf001, "change_feed")
    recs = changes.table_records(f, "public.bookings").where(F.col("op").isin("I", "U"))
    exact = {r.day: r.users for r in recs.groupBy(utc_date("commit_ts").alias("day")).agg(
        F.count_distinct(F.get_json_object("after", "$.user_id").try_cast("bigint")).alias("users")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.05 * n, 2)


def test_heavy_keys_include_the_service_user(spark, sf001):
    rows = {(r.table_name, r.row_key): r.share for r in feed.approx_heavy_keys(spark, sf001).collect()}
    assert ("public.app_users", 1) in rows
    assert all(s >= 0.009 for s in rows.values())


def test_seed_markets_and_model_names(spark, sf001):
    loaded = storage.seed_markets_load(spark, sf001)
    assert loaded.count() == 20
    run = models.bookings_model_run(spark, sf001, run_id="r-1")
    assert run.where(F.col("_run_id") != "r-1").count() == 0
    names = {r.market: r.market_name for r in run.select("market", "market_name").distinct().collect()}
    assert names.get("DUN") in (None, "Xara Vale")


def test_delete_keeps_unknown_predicate_rows(spark, sf001):
    out = storage.delete_cancelled_bookings(spark, sf001)
    b = read_table(spark, sf001, "bookings")
    doomed = b.where((F.lower(F.trim("status")) == "cancelled") & (F.col("ts") < F.lit("2025-01-01").cast("timestamp_ntz")))
    assert out.count() == b.count() - doomed.count()
    assert out.where(F.col("ts").isNull()).count() == b.where(F.col("ts").isNull()).count()


def test_model_contract_refuses_nulls(spark):
    bad = spark.createDataFrame([(None, "NL", 1, None, None, "r")],
                                "date_id int, market string, n bigint, amount_total decimal(38,2), "
                                "market_name string, _run_id string")
    with pytest.raises(ContractViolation, match="date_id"):
        enforce_contract(bad, models.DAILY_MODEL)


def test_heavy_keys_equal_exact_counts_over_many_partitions(spark):
    rows = [("t", 1)] * 300 + [("t", 2)] * 25 + [("u", k) for k in range(3, 2000)]
    df = spark.createDataFrame(rows, "table_name string, row_key long").repartition(13)
    got = {(r.table_name, r.row_key): r.share for r in heavy.heavy_keys(df, ["table_name", "row_key"], 0.01).collect()}
    total = len(rows)
    assert got == {("t", 1): 300 / total, ("t", 2): 25 / total}
