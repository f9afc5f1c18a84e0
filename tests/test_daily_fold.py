"""The one-pass daily fold against applying each arrival day's batch in turn."""

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.plans import replication
from sparkmart.plans.common import Replication


def test_daily_fold_matches_day_by_day(spark, sf001):
    rep = Replication(spark, sf001)
    snap = rep.snapshot("bookings").collect()
    log = rep.log("bookings").withColumn("day", F.to_date(F.col("_synced_at"))).collect()

    def rank(r):
        return (r._version, r._is_deleted, r._synced_at)

    state = {r.booking_id: r for r in snap}
    by_day = {}
    for r in log:
        by_day.setdefault(r.day, []).append(r)
    expected = []
    for day in sorted(by_day):
        before = dict(state)
        for r in by_day[day]:
            cur = state.get(r.booking_id)
            if cur is None or rank(r) > rank(cur):
                state[r.booking_id] = r
        live = sum(1 for r in state.values() if r._is_deleted == 0)
        changed = sum(1 for k, r in state.items() if k not in before or rank(before[k]) != rank(r))
        expected.append((day, live, len(state) - live, changed))
    got = [(r.day, r.live, r.tombstoned, r.changed)
           for r in replication.daily_batch_fold(spark, sf001).orderBy("day").collect()]
    assert got == expected
    assert isinstance(got[0][0], dt.date)
