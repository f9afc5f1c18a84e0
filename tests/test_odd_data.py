"""Jobs over the odd tables: nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import feed, replication


def test_current_has_one_row_per_key_on_odd_tables(spark, odd_dir):
    cur = replication.users_current(spark, odd_dir)
    assert cur.count() == cur.select("user_id").distinct().count()
    live = replication.users_live_by_country_day(spark, odd_dir)
    assert live.agg(F.sum("n")).first()[0] == cur.count()


def test_daily_fold_ends_at_current_state(spark, sf001):
    days = replication.daily_batch_fold(spark, sf001).orderBy("day").collect()
    assert days[-1].live == replication.bookings_current(spark, sf001).count()
