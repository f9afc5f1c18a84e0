"""Golden cases for the scalar functions: date keys, masks and JSON text."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions import (apply_masking, date_id, full_mask, json_string, null_mask,
                                 row_json, static_mask, utc_date, utc_hour, utc_minute)
from sparkmart.functions.values import amount_decimal, code_upper


def test_date_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2005, 3, 4, 23, 59, 59),), (None,)], "ts timestamp_ntz")
    rows = df.select(date_id("ts").alias("a"), date_id("ts", short=True).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(20050304, 50304), (None, None)]


def test_masks(spark):
    df = spark.createDataFrame([("Ab-12",), ("",), (None,), ("naïve ü",)], "s string")
    rows = df.select(full_mask(F.col("s")).alias("f"), static_mask(F.col("s")).alias("st"),
                     null_mask(F.col("s"), T.LongType()).alias("n")).collect()
    assert [r.f for r in rows] == ["*****", "", None, "*******"]
    assert [r.st for r in rows] == ["********", "********", None, "********"]
    assert all(r.n is None for r in rows)
    assert df.select(null_mask(F.col("s"), T.LongType()).alias("n")).schema["n"].dataType == T.LongType()


def test_unknown_policy_fails_closed(spark):
    df = spark.createDataFrame([("x",)], "s string")
    with pytest.raises(ValueError, match="unknown masking policy"):
        apply_masking(df, {"s": "reveal_all"})
    assert apply_masking(df, {"s": None}).first().s == "x"


def test_json_text(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b int, s string")
    r = df.select(row_json("a", "b").alias("j"), json_string(F.col("s")).alias("s"),
                  json_string(F.lit(None).cast("string")).alias("n"),
                  json_string(F.struct("a", "b"), nested=True).alias("st")).first()
    assert json.loads(r.j) == {"a": 1, "b": None}
    assert json.loads(r.s) == "x"
    assert r.n == "null"
    assert json.loads(r.st) == {"a": 1, "b": None}


def test_amount_decimal(spark):
    # Made-up exported amounts, including values that must not parse.
    raw = [" 1.005 ", "n/a", "", "-3.1", "1" * 37, "12.345", None]
    df = spark.createDataFrame([(v,) for v in raw], "s string")
    got = [r.d for r in df.select(amount_decimal("s").alias("d")).collect()]
    assert [None if g is None else str(g) for g in got] == ["1.01", None, None, "-3.10", None,
                                                            "12.35", None]


def test_code_upper(spark):
    df = spark.createDataFrame([(" nl ",), ("NL",), ("",), ("  ",), (None,)], "c string")
    assert [r.c for r in df.select(code_upper("c").alias("c")).collect()] == ["NL", "NL", None, None, None]


def test_utc_buckets_ignore_the_session_zone(spark):
    instant = dt.datetime(2025, 3, 1, 23, 30, 15, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    seen = []
    try:
        for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h"),
                          F.unix_micros(utc_minute("ts")).alias("m")).first()
            seen.append((r.d, r.h, r.m))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    hour_us = int(instant.replace(minute=0, second=0).timestamp() * 1_000_000)
    assert seen == [(dt.date(2025, 3, 1), hour_us, hour_us + 30 * 60_000_000)] * 3
