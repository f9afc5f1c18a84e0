"""Replica identity modes, numeric typing policy, gauge series and model schema names."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import aggregate, conform, identity, models, timeseries

T0 = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_identity_nothing_applies_inserts_only(spark):
    recs = spark.createDataFrame([(1, "I"), (2, "U"), (3, "D")], "version long, op string")
    assert [r.op for r in identity.applicable(recs, "nothing").collect()] == ["I"]
    assert sorted(r.op for r in identity.unapplicable(recs, "nothing").collect()) == ["D", "U"]
    assert identity.applicable(recs, "full").count() == 3
    assert identity.unapplicable(recs, "index").count() == 0
    with pytest.raises(ValueError):
        identity.applicable(recs, "whatever")


def test_unbounded_numerics(spark):
    df = spark.createDataFrame([(decimal.Decimal("12.5"), "x")], "n decimal(38,10), s string")
    as_text = conform.unbounded_numerics(df, as_string=True).first()
    assert as_text.n == "12.5000000000" and as_text.s == "x"
    typed = conform.unbounded_numerics(df, scale=2)
    assert typed.schema["n"].dataType.scale == 2 and typed.first().n == decimal.Decimal("12.50")


def test_gauge_series_last_sample_per_step(spark):
    rows = [("c", T0 + dt.timedelta(seconds=s), v) for s, v in [(5, 1e6), (30, 3e6), (60, 2e6), (65, 4e6)]]
    df = spark.createDataFrame(rows, "container string, ts timestamp, value double")
    out = timeseries.gauge_series(df, ["container"], T0, T0 + dt.timedelta(minutes=5), 60, 1e6)
    got = sorted((r.step_ts, r.value) for r in out.collect())
    base = T0.replace(tzinfo=None)
    assert got == [(base + dt.timedelta(minutes=1), 2.0), (base + dt.timedelta(minutes=2), 4.0)]


def test_schema_name():
    assert models.schema_name("  marts ", "analytics") == "marts"
    assert models.schema_name(None, "analytics") == "analytics"
    assert models.schema_name("  ", "analytics") == "analytics"


def test_multiset_counts_round_trip(spark):
    rows = [("a", None), ("a", None), ("b", "x"), ("a", None)]
    df = spark.createDataFrame(rows, "k string, v string")
    counted = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    back = identity.as_rows(counted)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: (r[0], r[1] or ""))


def test_subtotal_modes(spark):
    df = spark.createDataFrame([("x", "p", 1), ("x", None, 2), ("y", "q", 3)], "a string, b string, v int")
    aggs = [F.sum("v").alias("s")]
    rollup = aggregate.subtotals(df, ["a", "b"], aggs)
    assert sorted(r.level for r in rollup.collect()) == [0, 0, 0, 1, 1, 2]
    assert rollup.where("level = 0 and a = 'x' and b is null").first().s == 2
    assert rollup.where("level = 2").first().s == 6
    cube = aggregate.subtotals(df, ["a", "b"], aggs, mode="cube")
    assert cube.where("level = 1").count() == 2 + 3
    sets = aggregate.subtotals(df, ["a", "b"], aggs, mode="sets", sets=[["a"], []])
    assert sorted((r.a, r.level, r.s) for r in sets.collect() if r.a) == [("x", 1, 3), ("y", 1, 3)]
