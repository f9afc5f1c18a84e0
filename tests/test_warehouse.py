"""Scheduled runs over one lasting store, against the same model worked out in plain Python."""

import os
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from sparkmart.operators.models import SchemaChangeError
from sparkmart.plans import warehouse
from sparkmart.plans.common import Replication
from sparkmart.plans.warehouse import ModelSettings, Warehouse, user_measures


def expected(rep):
    """The model after all runs: rows of live users, with the run that last changed them."""
    state, model = {"app_users": {}, "bookings": {}}, {}
    logs = {name: [(r, 0) for r in rep.snapshot(name).collect()] for name in state}
    for name in state:
        for r in rep.log(name).collect():
            arrived = r["_synced_at"].astimezone(timezone.utc)
            logs[name].append((r, next((i for i, t in enumerate(warehouse.WEEKS, 1) if t is None or arrived < t))))
    for run in range(5):
        for name, key in (("app_users", "user_id"), ("bookings", "booking_id")):
            for r, taken in logs[name]:
                order = (r["_version"], r["_is_deleted"], r["_synced_at"])
                if taken == run and (r[key] not in state[name] or order > state[name][r[key]][0]):
                    state[name][r[key]] = (order, r)
        owned = {}
        for order, b in state["bookings"].values():
            if not order[1]:
                owned.setdefault(b["user_id"], []).append(b["ts"])
        live = {k for k, (order, _) in state["app_users"].items() if not order[1]}
        found = {u: (len(owned.get(u, [])), max((t for t in owned.get(u, []) if t), default=None)) for u in live}
        model = {u: (*v, model[u][2] if u in model and model[u][:2] == v else run + 1) for u, v in found.items()}
    return model


def rows(df):
    return {r["user_id"]: tuple(r)[1:] for r in df.collect()}


def files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_weekly_runs_equal_plain_model(spark, sf0001, tmp_path):
    rep, root = Replication(spark, sf0001), str(tmp_path / "store")
    found = rows(warehouse.warehouse_weekly_runs(spark, sf0001, root))
    assert found == expected(rep) and len({r[2] for r in found.values()}) == 5
    store = Warehouse(rep, root)
    audit = {(r["run"], r["table"]): r["rows"] for r in store.audit().collect()}
    assert {run for run, _ in audit} == {1, 2, 3, 4, 5}
    assert sum(n for (_, t), n in audit.items() if t == "bookings") == store.log("bookings").count()
    assert audit[5, "user_bookings"] == sum(r[2] == 5 for r in found.values())
    assert store.log("quarantine").count() == sum(n for (_, t), n in audit.items() if t == "quarantine") > 0
    # Further runs find nothing new, and write no model row.
    before = files(f"{root}/user_bookings")
    assert rows(warehouse.warehouse_weekly_runs(spark, sf0001, root)) == found
    assert files(f"{root}/user_bookings") == before


def test_a_run_that_broke_off_is_run_again(spark, sf0001, tmp_path, monkeypatch):
    rep = Replication(spark, sf0001)
    whole, broken = Warehouse(rep, str(tmp_path / "a")), Warehouse(rep, str(tmp_path / "b"))
    for store in (whole, broken):
        store.load()
    whole.sync(warehouse.WEEKS[0])
    for part in ("_update_model", "audited"):
        with monkeypatch.context() as m:
            if part == "audited":
                m.setattr(store.model, "read", lambda *_: 1 / 0)
            else:
                m.setattr(store, part, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                broken.sync(warehouse.WEEKS[0])
    broken.sync(warehouse.WEEKS[0])
    assert rows(broken.model.read()) == rows(whole.model.read())
    a, b = (sorted(map(tuple, s.audit().drop("folder").collect())) for s in (whole, broken))
    assert a == b
    assert broken.log("bookings").count() == whole.log("bookings").count()


def test_untouched_users_keep_their_buckets(spark, sf0001, tmp_path):
    rep = Replication(spark, sf0001)
    store = Warehouse(rep, str(tmp_path / "s"))
    store.model.bucket, store.model.settings = F.pmod("user_id", F.lit(50)).cast("int"), {"count": 50}
    store.load()
    first = store.audit().agg(F.max("run")).first()[0]
    one = rep.feed.where("table_name = 'public.bookings' and op = 'U' and get_json_object(after, '$.user_id') > 1")
    rep.feed = one.orderBy("version").limit(1)
    before = files(f"{store.root}/user_bookings")
    store.sync()
    after = files(f"{store.root}/user_bookings")
    assert first == 1 and before.items() <= after.items() and 1 <= len(after) - len(before) <= 2


def test_settings_of_the_model(spark, sf0001, tmp_path):
    rep = Replication(spark, sf0001)
    store = Warehouse(rep, str(tmp_path / "s"))
    store.load()
    wider = user_measures() | {"first_ts": F.min("ts")}
    with pytest.raises(SchemaChangeError):
        store.sync(warehouse.WEEKS[0], ModelSettings(wider, "fail"))
    store.sync(warehouse.WEEKS[0], ModelSettings(wider))
    assert "first_ts" not in store.model.read().columns
    store.sync(warehouse.WEEKS[1], ModelSettings(wider, "append_new_columns"))
    added = store.model.read()
    assert added.where("first_ts is not null and run < 3").count() == 0 < added.where("first_ts is not null").count()
    store.sync(warehouse.WEEKS[2], ModelSettings(wider, full_refresh=True))
    assert store.model.read().where("run <> 4 or (n_bookings > 0 and last_ts is not null and first_ts is null)").count() == 0
    store.sync(None, ModelSettings(on_schema_change="sync_all_columns"))
    assert {u: r[:2] for u, r in rows(store.model.read()).items()} == {u: r[:2] for u, r in expected(rep).items()}
