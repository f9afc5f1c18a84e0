"""Current state over random change logs equals a brute-force fold, whatever the order."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from sparkmart.operators import resolve

SCHEMA = "id long, v string, _version long, _is_deleted tinyint, _synced_at timestamp"
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

record = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", None]),
                   st.integers(0, 6), st.integers(0, 1), st.integers(0, 3))


def brute_force(log):
    best = {}
    for r in log:
        rank = (r[2], r[3], r[4], tuple((x is None, x) for x in r[1:2]))
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return {k: (r[2], r[3]) for k, (_, r) in best.items() if r[3] == 0}


@settings(max_examples=5, deadline=None)
@given(st.lists(record, min_size=1, max_size=25))
def test_current_equals_brute_force(spark, log):
    rows = [(i, v, ver, d, T0 + dt.timedelta(seconds=s)) for i, v, ver, d, s in log]
    got = {r.id: (r._version, r._is_deleted)
           for r in resolve.current(spark.createDataFrame(rows, SCHEMA), ["id"]).collect()}
    assert got == brute_force(log)
