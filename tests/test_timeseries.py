"""Counter rates, dashboard steps and scrape gaps on small hand-made series."""

import datetime as dt

import pytest

from sparkmart.operators import timeseries as ts_ops

T0 = dt.datetime(2025, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def test_counter_rate_golden(spark):
    df = spark.createDataFrame([("c", at(s), v) for s, v in [(0, 10.0), (5, 20.0), (10, 5.0), (15, 15.0)]],
                               "container string, ts timestamp, value double")
    rates = [r.rate for r in ts_ops.trailing_rate(df, ["container"]).orderBy("ts").collect()]
    assert rates[0] is None
    assert rates[1:] == pytest.approx([2.0, 1.5, 25 / 15])


def test_rate_window_is_trailing_minute(spark):
    df = spark.createDataFrame([("c", at(s), float(s)) for s in (0, 30, 60, 90)],
                               "container string, ts timestamp, value double")
    rates = [r.rate for r in ts_ops.trailing_rate(df, ["container"]).orderBy("ts").collect()]
    assert rates == [None, pytest.approx(1.0), pytest.approx(1.0), pytest.approx(1.0)]


def test_gaps(spark):
    df = spark.createDataFrame([("c", "m", at(s)) for s in (0, 5, 10, 25, 30, 37.6)],
                               "container string, metric string, ts timestamp")
    rows = ts_ops.gaps(df, ["container", "metric"]).orderBy("gap_start").collect()
    assert [(r.gap_start, r.gap_end, r.missed) for r in rows] == [(at(10).replace(tzinfo=None), at(25).replace(tzinfo=None), 2),
                                                                 (at(30).replace(tzinfo=None), at(37.6).replace(tzinfo=None), 1)]


def test_step_of(spark):
    df = spark.createDataFrame([(at(0),), (at(0.5),), (at(60),)], "ts timestamp")
    steps = [r.s for r in df.select(ts_ops.step_of(df.ts).alias("s")).collect()]
    assert steps == [at(0).replace(tzinfo=None), at(60).replace(tzinfo=None), at(60).replace(tzinfo=None)]
