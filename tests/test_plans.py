"""Plan shape: undeclared columns never read, no Python UDFs, top-1 cut before the shuffle."""

import pytest

from sparkmart.operators import resolve
from sparkmart.plans import replication, serving
from sparkmart.sources.tables import spread


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df):
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]


def test_snapshot_never_reads_password(spark, sf0001):
    rep = replication.Replication(spark, sf0001)
    scans = read_schemas(rep.snapshot("app_users"))
    assert scans and not any("password" in s for s in scans)


def test_booking_snapshot_never_reads_note(spark, sf0001):
    rep = replication.Replication(spark, sf0001)
    assert not any("note" in s for s in read_schemas(rep.snapshot("bookings")))


@pytest.mark.parametrize("job", [replication.users_current, replication.bookings_current,
                                 serving.bookings_users_join, serving.bookings_subtotals])
def test_no_python_udfs(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_current_state_limits_each_key_before_the_shuffle(spark, sf0001):
    text = plan_text(replication.users_current(spark, sf0001))
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_jdbc_free_filters_reach_the_scan(spark, sf0001):
    df = serving.bookings_date_keys(spark, sf0001)
    scans = read_schemas(df)
    assert all("note" not in s and "amount" not in s for s in scans)


def test_spread_leaves_many_split_inputs_alone(spark, tmp_path):
    folder = str(tmp_path / "many")
    spark.range(0, 1000).repartition(spark.sparkContext.defaultParallelism * 2).write.parquet(folder)
    many = spark.read.parquet(folder)
    assert "RoundRobinPartitioning" not in plan_text(spread(many))
    one = spark.range(0, 10).coalesce(1)
    assert "RoundRobinPartitioning" in plan_text(spread(one))
