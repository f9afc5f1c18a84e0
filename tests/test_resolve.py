"""Versioned-row resolution: the golden change log, and order and replay properties."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st

from sparkmart.operators import resolve

SCHEMA = "id long, country string, _version long, _is_deleted tinyint, _synced_at timestamp"
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

# The golden log, in arrival order: late updates, deletes first, redeliveries, ties, null keys.
GOLDEN = [
    (1, "ZA", 1, 0), (1, "NL", 3, 0), (1, "DE", 2, 0),
    (2, "FR", 5, 1), (2, "FR", 4, 0),
    (3, "US", 6, 1), (3, "CA", 7, 0), (3, "CA", 7, 0),
    (4, "JP", 8, 1), (4, "JP", 8, 0),
    (None, "BR", 9, 0), (None, "AR", 10, 0),
]


def golden(spark, rows=GOLDEN):
    return spark.createDataFrame([(i, c, v, d, T0) for i, c, v, d in rows], SCHEMA)


def test_golden_history(spark):
    assert resolve.history(golden(spark), ["id"]).count() == 10


def test_golden_latest(spark):
    assert resolve.latest(golden(spark), ["id"]).count() == 5


def test_golden_current(spark):
    rows = resolve.current(golden(spark), ["id"]).select("id", "country").collect()
    assert sorted(rows, key=lambda r: (r.id is None, r.id or 0)) == [(1, "NL"), (3, "CA"), (None, "AR")]


def _state(df):
    rows = [tuple(r) for r in df.select("id", "country", "_version", "_is_deleted").collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


@settings(max_examples=4, deadline=None)
@given(st.randoms(use_true_random=False), st.integers(min_value=0, max_value=3))
def test_current_ignores_order_and_repeats(spark, rnd, repeats):
    rows = list(GOLDEN) + [GOLDEN[rnd.randrange(len(GOLDEN))] for _ in range(repeats)]
    rnd.shuffle(rows)
    assert _state(resolve.current(golden(spark, rows), ["id"])) == _state(resolve.current(golden(spark), ["id"]))


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=0, max_value=len(GOLDEN)))
def test_apply_batch_over_any_split_equals_whole_log(spark, cut):
    rows = list(GOLDEN)
    random.Random(cut).shuffle(rows)
    state = resolve.latest(golden(spark, rows[:cut] or [GOLDEN[0]]), ["id"])
    batch = golden(spark, rows[cut:] + [GOLDEN[0]])
    merged = resolve.apply_batch(state, batch, ["id"])
    assert _state(merged) == _state(resolve.latest(golden(spark), ["id"]))
    again = resolve.apply_batch(merged, batch, ["id"])
    assert _state(again) == _state(merged)
