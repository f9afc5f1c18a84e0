"""Change records: validity of images, stamping, and key-update tombstones."""

import datetime as dt

from pyspark.sql import types as T

from sparkmart.operators import changes
from sparkmart.plans.common import Replication

FEED = ("version long, table_name string, op string, row_key long, commit_ts timestamp, "
        "synced_at timestamp, before string, after string")
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
FIELDS = [T.StructField("user_id", T.LongType()), T.StructField("name", T.StringType()),
          T.StructField("age", T.ShortType()), T.StructField("at", T.TimestampNTZType())]


def feed(spark, rows):
    return spark.createDataFrame([(v, "public.u", op, k, T0, T0, b, a) for v, op, k, b, a in rows], FEED)


def test_validity(spark):
    rows = [
        (1, "I", 1, None, '{"user_id": 1, "name": "a"}'),
        (2, "I", 2, None, '{"user_id": 2, "name": "cut sho'),  # made-up cut-short image
        (3, "D", 3, '{"user_id": 3}', None),
        (4, "D", 4, None, None),
        (5, "X", 5, None, '{"user_id": 5}'),
        (6, "U", 6, None, '[1, 2]'),
    ]
    got = feed(spark, rows).select("version", changes.is_valid().alias("ok")).collect()
    assert {r.version: r.ok for r in got} == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}


def test_stamp(spark):
    rows = [(7, "U", 1, None, '{"user_id": 1, "name": "ü", "age": 30, "at": "2025-01-02 03:04:05.123456", "password": "x"}'),
            (8, "D", 1, '{"user_id": 1}', None)]
    out = changes.stamp(feed(spark, rows), FIELDS).orderBy("_version").collect()
    assert out[0].asDict() == {"user_id": 1, "name": "ü", "age": 30,
                               "at": dt.datetime(2025, 1, 2, 3, 4, 5, 123456), "_version": 7,
                               "_is_deleted": 0, "_synced_at": dt.datetime(2025, 3, 1)}
    assert (out[1].user_id, out[1].name, out[1]._is_deleted) == (1, None, 1)
    assert "password" not in changes.stamp(feed(spark, rows), FIELDS).columns


def test_key_update_tombstones(spark):
    rows = [(9, "U", 2, '{"user_id": 1}', '{"user_id": 2, "name": "b"}'),
            (10, "U", 2, None, '{"user_id": 2, "name": "c"}'),
            (11, "U", 2, '{"user_id": 2}', '{"user_id": 2, "name": "d"}')]
    tombs = changes.key_update_tombstones(feed(spark, rows), "user_id", T.LongType(), FIELDS).collect()
    assert [(t.user_id, t._version, t._is_deleted, t.name) for t in tombs] == [(1, 9, 1, None)]
