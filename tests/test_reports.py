"""Reports over amounts, periods and silences, against plain Python."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import exact_sum, gaps
from sparkmart.plans import feed, serving
from sparkmart.plans.common import Replication
from sparkmart.sources.store import TableStore
from sparkmart.sources.tables import read_table


def plain(number):
    text = format(number, "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text in ("-0", "") else text


@pytest.mark.parametrize("numbers", [
    ["1" * 60, "-" + "9" * 61, "0.5"], ["9" * 18, "1"], ["-.50", "+0.25", "00.250"], ["5.", "-5"], ["0", "-0.00"],
    ["123456789012345678.000000000000000001", "-0." + "0" * 40 + "7"], ["-1000000000000000000", "1"], ["9" * 5000, "1"]])
def test_sums_are_exact_for_any_length(spark, numbers):
    texts = [*numbers, None, "", "n/a", "1e5", "1.2.3", ".", "-", "1 2", "٣"]
    rows = spark.createDataFrame([(None, t) for t in texts] + [("x", "n/a")], "k string, v string")
    found = {r["k"]: (r["rows"], r["numbers"], r["total"]) for r in exact_sum.exact_totals(rows, ["k"], "v").collect()}
    with localcontext(prec=6000):
        total = plain(sum(map(Decimal, numbers)))
    assert found == {None: (len(texts), len(numbers), total), "x": (1, 0, None)}


def test_totals_of_live_bookings(spark, sf0001):
    store, sums = TableStore(spark), defaultdict(lambda: [0, 0, Decimal(0)])
    found = serving.unbounded_amount_totals(spark, sf0001, store).collect()
    with localcontext(prec=200):
        for r in store.read("bookings").collect():
            entry, amount = sums[r["currency"]], (r["amount"] or "").strip()
            entry[0] += 1
            if amount.strip("+-.0123456789") == "" and amount:
                entry[1] += 1
                entry[2] += Decimal(amount)
        assert {r["currency"]: (r["bookings"], r["amounts"], r["total"]) for r in found} == {
            k: (n, m, plain(t)) for k, (n, m, t) in sums.items()}
    assert max(len(r["total"]) for r in found) > 38


def test_distinct_bookers_are_near_the_exact_numbers(spark, sf001):
    store, exact = TableStore(spark), defaultdict(set)
    found = serving.distinct_bookers_by_period(spark, sf001, store).collect()
    for r in serving.bookings_current(spark, sf001).where("ts is not null and user_id is not null").collect():
        day = r["ts"].date()
        for period, start in (("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1)),
                              ("year", day.replace(month=1, day=1))):
            exact[period, start].add(r["user_id"])
    assert {(r["period"], r["start"]) for r in found} == set(exact)
    for r in found:
        n = len(exact[r["period"], r["start"]])
        assert abs(r["users"] - n) <= max(2, n * 0.05)
    assert store.read("daily_bookers").agg(F.max(F.length("summary"))).first()[0] < 20_000


def expected_gaps(commits, least):
    hour, latest, found = 3_600_000_000, max(t for ts in commits.values() for t in ts), {}
    for table, times in commits.items():
        times = sorted(times)
        hours = range(-(-times[0] // hour), times[-1] // hour)
        held = defaultdict(int)
        for t in times:
            held[t // hour] += 1
        rate = {h: sum(held[x] for x in hours if x % 24 == h) / max(1, sum(x % 24 == h for x in hours)) for h in range(24)}
        for a, b in zip(times, [*times[1:], None]):
            expected = round(sum(rate[x % 24] for x in range(a // hour + 1, (b or latest) // hour)), 6)
            if expected >= least:
                found[table, a] = (b, expected)
    return found


def test_gaps_match_plain_rates(spark, sf001):
    commits = defaultdict(set)
    for r in read_table(spark, sf001, "feed_commits").select("table_name", F.unix_micros("commit_ts").alias("t")).collect():
        commits[r["table_name"]].add(r["t"])
    rows = feed.feed_gap_report(spark, sf001).select("table_name", F.unix_micros("gap_start"), F.unix_micros("gap_end"), "expected")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in rows.collect()}
    expected = expected_gaps(commits, 10)
    assert found.keys() == expected.keys() and len(found) > 0
    for key, (end, amount) in found.items():
        assert end == expected[key][0] and amount == pytest.approx(expected[key][1], abs=2e-6)


def test_an_outage_is_found_and_a_quiet_night_is_not(spark):
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    times = [start + timedelta(minutes=10 * i) for i in range(6 * 24 * 20)]
    busy = [t for t in times if 8 <= t.hour < 20 and not (t.day == 9 and 10 <= t.hour < 15)]
    rows = spark.createDataFrame([("a", t) for t in busy] + [("b", times[-1])], "s string, t timestamp")
    found = gaps.unusual_gaps(rows, "s", "t", 10).collect()
    assert [(r["gap_start"].astimezone(timezone.utc).day, r["gap_end"] is None) for r in found] == [(9, False)]
    assert gaps.unusual_gaps(rows.limit(0), "s", "t", 10).count() == 0


def test_read_points_equal_a_search_through_all_changes(spark, sf0001):
    hour = timedelta(hours=1)
    arrived = sorted((r["version"], r["synced_at"].astimezone(timezone.utc))
                     for r in feed._first_arrivals(Replication(spark, sf0001)).collect())
    found = feed.consistent_read_points(spark, sf0001).orderBy("as_of").collect()
    times = [r["as_of"].astimezone(timezone.utc) for r in found]
    first, last = min(a for _, a in arrived), max(a for _, a in arrived)
    assert times[0] - hour < first <= times[0] and times[-1] - hour < last <= times[-1]
    assert times == [times[0] + i * hour for i in range(len(times))]
    for row, at in zip(found, times):
        missing = min((v for v, a in arrived if a > at), default=math.inf)
        readable = max((v for v, _ in arrived if v < missing), default=None)
        held = sum(a <= at and v >= missing for v, a in arrived)
        assert (row["read_version"], row["held_back"]) == (readable, held)
