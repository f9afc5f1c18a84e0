"""Model jobs: incremental builds, range backfills, schema changes, history and scheduled runs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from graphlib import TopologicalSorter
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import date_id, word_lower
from sparkmart.operators import checks, generate, models, resolve
from sparkmart.operators.extracts import ExtractHistory
from sparkmart.operators.sequence import last_known_value
from sparkmart.plans.common import Replication, instant, utc
from sparkmart.plans.replication import BOOKINGS, USERS, bookings_current, users_current
from sparkmart.plans.storage import markets
from sparkmart.session import run_folder
from sparkmart.sources.store import TableStore
from sparkmart.sources.tables import bucket_count, read_table, table_path
from sparkmart.spec import DELETED, SYNCED_AT, VERSION, Declaration, DeclaredColumn

KEY = ["booking_id"]

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = (
    "bookings_incremental_append",
    "bookings_incremental_upsert",
    "bookings_schema_change",
    "bookings_range_backfill",
    "bookings_changed_slices",
    "users_history_intervals",
    "bookings_extract_history",
    "bookings_history_with_users",
    "bookings_model_run",
    "model_selection_run",
    "clone_bookings_changes",
    "generate_users",
    "snapshot_diff_feed",
    "bookings_status_history",
)


def _extract(spark, base_dir, keep_channel: bool = False) -> DataFrame:
    batch = read_table(spark, base_dir, "booking_batch")
    return batch if keep_channel else batch.drop("channel")


def bookings_incremental_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyless incremental model: build from bookings, then add extract rows past the mark."""
    store = TableStore(spark)
    models.incremental_append(store, "bookings_model", read_table(spark, base_dir, "bookings"),
                              "modified_at")
    return models.incremental_append(store, "bookings_model", _extract(spark, base_dir), "modified_at")


def new_booking_rows(spark, base_dir, keep_channel: bool = False) -> DataFrame:
    """The extract with copies removed and one row per booking, its latest modification."""
    return models.latest_by(_extract(spark, base_dir, keep_channel), KEY, "modified_at")


def _bookings_model(spark, base_dir, store: TableStore) -> DataFrame:
    """The bookings model as first built, in buckets of its key."""
    return models.replace_in_buckets(store, "bookings_model", read_table(spark, base_dir, "bookings"), KEY,
                                     bucket_count(spark, table_path(base_dir, "bookings")))


def bookings_incremental_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed incremental model: extract rows replace every target row with the same booking_id."""
    store = TableStore(spark)
    _bookings_model(spark, base_dir, store)
    return models.incremental_upsert(store, "bookings_model", new_booking_rows(spark, base_dir), KEY)


def bookings_schema_change(spark: SparkSession, base_dir: str,
                           on_schema_change: str = "append_new_columns") -> DataFrame:
    """Keyed incremental model whose new source adds a column; the target gains it."""
    store = TableStore(spark)
    _bookings_model(spark, base_dir, store)
    return models.incremental_upsert(store, "bookings_model",
                                     new_booking_rows(spark, base_dir, keep_channel=True), KEY,
                                     on_schema_change=on_schema_change)


def daily_bookings_rows(bookings: DataFrame, range_min: datetime, range_max: datetime,
                        size_days: int) -> DataFrame:
    lo = F.lit(range_min.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(range_max.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    inside = bookings.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    return (inside.select(F.to_date("ts").alias("day"),
                          models.range_slice(F.col("ts"), range_min, size_days).alias("slice"))
            .groupBy("day", "slice").agg(F.count(F.lit(1)).alias("n")))


def bookings_range_backfill(spark: SparkSession, base_dir: str,
                            range_min: datetime = datetime(2024, 5, 1),
                            range_max: datetime = datetime(2025, 5, 1),
                            size_days: int = 7) -> DataFrame:
    """Daily bookings over a range, stored per half-open slice of ``size_days`` days.

    All slices are built in one job; a later backfill of chosen slices replaces just those.
    """
    rows = daily_bookings_rows(read_table(spark, base_dir, "bookings", ["ts"]),
                               range_min, range_max, size_days)
    store = TableStore(spark)
    models.build_slices(store, "bookings_daily", rows)
    return store.read("bookings_daily").select("day", "slice", "n")


def bookings_changed_slices(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                            changes: DataFrame | None = None, range_min: datetime = datetime(2024, 5, 1),
                            range_max: datetime = datetime(2025, 5, 1), size_days: int = 7) -> DataFrame:
    """Daily bookings after a batch of changes, of which only the weeks it touches are built again.

    ``changes`` has one new row for each changed booking; by default they come from the second
    extract. A booking that moves to another week touches both. The store keeps bookings and model
    for the next batch.
    """
    store = store or TableStore(spark)
    if not store.exists("bookings_daily"):
        stored = _bookings_model(spark, base_dir, store)
        models.build_slices(store, "bookings_daily", daily_bookings_rows(stored, range_min, range_max, size_days))
    changes = new_booking_rows(spark, base_dir) if changes is None else changes
    inside = range((range_max - range_min).days // size_days + 1)
    touched = [s for s in models.changed_slices(store.read("bookings_model"), changes, KEY, ["ts"], "ts",
                                                range_min, size_days) if s in inside]
    bookings = models.incremental_upsert(store, "bookings_model", changes, KEY)
    if touched:
        rows = daily_bookings_rows(bookings.where(models.range_slice(F.col("ts"), range_min, size_days).isin(touched)),
                                   range_min, range_max, size_days)
        models.build_slices(store, "bookings_daily", rows, touched)
    return store.read("bookings_daily").select("day", "slice", "n")


def users_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of users over username, email, age and country."""
    rep = Replication(spark, base_dir)
    hist = resolve.history(rep.candidates(USERS, extra=["commit_ts"]), rep.keys(USERS))
    hist = hist.withColumn("_start", F.coalesce(F.col("commit_ts"), instant(rep.load_time)))
    return models.history_intervals(hist, rep.keys(USERS), ["username", "email", "age", "country"],
                                    VERSION, DELETED, "_start")


def bookings_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of bookings over status, amount, market and service time.

    Built from the versioned bookings replica (snapshot and feed): each change of a tracked
    column opens a new interval, a delete closes the open one.
    """
    rep = Replication(spark, base_dir)
    keys = rep.keys(BOOKINGS)
    hist = resolve.history(rep.candidates(BOOKINGS, extra=["commit_ts"]), keys)
    hist = hist.withColumn("_start", F.coalesce(F.col("commit_ts"), instant(rep.load_time)))
    return models.history_intervals(hist, keys, ["status", "amount", "market_code", "ts"],
                                    VERSION, DELETED, "_start")


def bookings_extract_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Type-2 history of bookings kept without a change log, from two extracts of the table.

    Of a booking's rows in an extract the last modified one counts; bookings with several such rows
    are left as they are, and reported in the folder ``ambiguous`` under ``root``. The job can go on
    with the history that an earlier run left there.
    """
    root = root or run_folder(spark, "bookings-history")
    compared = ["user_id", "market_code", "ts", "amount", "currency", "status"]
    history = ExtractHistory(spark, root, KEY[0], compared, bucket_count(spark, table_path(base_dir, "bookings")))
    for table, at in (("bookings", "2025-03-01 00:00:00"), ("booking_batch", "2025-03-16 00:00:00")):
        if utc(at).isoformat() in history.extracts:
            continue
        rows = read_table(spark, base_dir, table, [*KEY, *compared, "modified_at"]).distinct()
        newest = Window.partitionBy(*KEY).orderBy(F.desc("modified_at"))
        ranked = (rows.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank")
                  .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*KEY))))
        ranked.where("_rows > 1").select(*KEY, instant(at).alias("extract")).distinct().write.mode(
            "append").parquet(f"{root}/ambiguous")
        history.add(ranked.where("_rows = 1").drop("_rows"), utc(at))
    return history.read()


def bookings_history_with_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every booking with its user as that user stood at that version.

    Versions of users and bookings are put in one order, so no pairs are formed, and a user with
    very many bookings is spread over several tasks.
    """
    rep = Replication(spark, base_dir)
    bookings = resolve.history(rep.candidates(BOOKINGS), rep.keys(BOOKINGS)).where(F.col(DELETED) == 0)
    users = resolve.history(rep.candidates(USERS), rep.keys(USERS))
    state = F.struct(F.col(VERSION).alias("version"), F.col(DELETED).alias("deleted"), "country")
    # At the same version the user's row comes first.
    events = (bookings.select("user_id", "booking_id", VERSION, (F.col(VERSION) * 2 + 1).alias("place"),
                              F.lit(True).alias("booking"))
              .unionByName(users.select("user_id", (F.col(VERSION) * 2).alias("place"), state.alias("state"),
                                        F.lit(False).alias("booking")), allowMissingColumns=True))
    found = last_known_value(events, ["user_id"], "place", F.col("state"), "user").where("booking")
    user = F.when(F.col("user_id").isNotNull(), F.col("user"))
    live = F.coalesce(user["deleted"] == 0, F.lit(False))
    return found.select("booking_id", VERSION, "user_id", user["version"].alias("user_version"),
                        live.alias("user_live"), F.when(live, user["country"]).alias("country"))


# Declaration of the daily bookings model: its contract.
DAILY_MODEL = Declaration("bookings_daily_market", (
    DeclaredColumn("date_id", "Int32", False, 1),
    DeclaredColumn("market", "Nullable(String)", True, 2),
    DeclaredColumn("n", "Int64", False, 3),
    DeclaredColumn("amount_total", "Nullable(Decimal(38, 2))", True, 4),
    DeclaredColumn("market_name", "Nullable(String)", True, 5),
    DeclaredColumn("_run_id", "String", False, 6),
))


def market_names(spark, base_dir) -> DataFrame:
    """Market code to name, from the accepted seed line with the smallest line number."""
    accepted, _ = markets(spark, base_dir)
    return first_line_names(accepted)


def first_line_names(accepted: DataFrame) -> DataFrame:
    """Per market code, the name on its accepted line with the smallest line number."""
    return (accepted.where(F.col("market_code").isNotNull()).groupBy("market_code")
            .agg(F.min_by("market_name", "line_no").alias("market_name")))


def daily_market_model(bookings: DataFrame, names: DataFrame, run_id: str) -> DataFrame:
    """Live bookings per service day and normalised market, with market names and run id."""
    b = bookings.where(F.col("ts").isNotNull()).select(
        date_id("ts").alias("date_id"), F.upper(F.trim("market_code")).alias("market"), "amount")
    agg = b.groupBy("date_id", "market").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("amount").alias("amount_total"))
    j = agg.join(names, agg.market == names.market_code, "left")
    return models.stamp_run(j.select("date_id", "market", "n",
                                     F.col("amount_total").cast("decimal(38,2)").alias("amount_total"),
                                     "market_name"), run_id)


def bookings_model_run(spark: SparkSession, base_dir: str, run_id: str = "run-0001",
                       full_refresh: bool = True, store: TableStore | None = None) -> DataFrame:
    """Scheduled model run: daily live bookings per market, audited, contract-checked, published.

    The model is published as a view; on full refresh it is also written as a table, after its
    contract is checked. Rows written per model and run id are added to an audit table.
    """
    model = daily_market_model(bookings_current(spark, base_dir), market_names(spark, base_dir),
                               run_id)
    view = models.publish_view(model, "bookings_daily_market")
    if not full_refresh:
        return view
    store = store or TableStore(spark)
    written = store.replace("bookings_daily_market", checks.enforce_contract(view, DAILY_MODEL))
    audit = models.rows_per_run(written, "bookings_daily_market")
    store.create_if_absent("model_audit", audit.limit(0))
    store.append("model_audit", audit)
    return written


@dataclass
class Model:
    """A named model: how to build it, how to store it, and what it reads."""

    name: str
    build: Callable[[dict], DataFrame]
    materialized: str = "view"          # view, table or incremental
    depends_on: tuple[str, ...] = ()
    unique_key: tuple[str, ...] = ()
    cursor: str | None = None
    tags: set[str] = field(default_factory=set)
    on_schema_change: str = "ignore"


def run_models(spark: SparkSession, project: list[Model], select: set[str], store: TableStore,
               run_id: str, full_refresh: bool = False) -> DataFrame:
    """Run the selected models and everything they depend on, in dependency order.

    Each model reads its inputs by name from the models built before it. With ``full_refresh``,
    incremental models are built anew from all of their source. Returns one row per
    model run: name, materialization and rows stored (NULL for views, which store nothing and
    would have to be recomputed to be counted).
    """
    by_name = {m.name: m for m in project}
    needed, todo = set(), list(select)
    while todo:
        name = todo.pop()
        if name not in needed:
            needed.add(name)
            todo.extend(by_name[name].depends_on)
    order = TopologicalSorter({n: set(by_name[n].depends_on) for n in needed}).static_order()
    built, report = {}, []
    for name in order:
        m = by_name[name]
        df = m.build(built)
        if m.materialized == "view":
            out = models.publish_view(df, name)
        elif m.materialized == "table" or full_refresh and m.materialized == "incremental":
            out = store.replace(name, df)
        elif m.materialized == "incremental":
            if m.unique_key:
                out = models.incremental_upsert(store, name, df, list(m.unique_key),
                                                m.on_schema_change)
            else:
                out = models.incremental_append(store, name, df, m.cursor)
        else:
            raise ValueError(f"unknown materialization {m.materialized!r} of {name}")
        built[name] = out
        report.append((name, m.materialized, run_id))
    rows = [(n, mat, rid, None if mat == "view" else built[n].count()) for n, mat, rid in report]
    return spark.createDataFrame(rows, "model string, materialized string, run_id string, rows bigint")


def booking_project(spark: SparkSession, base_dir: str, run_id: str) -> list[Model]:
    """The booking warehouse's models."""
    return [
        Model("markets", lambda m: markets(spark, base_dir)[0], "table"),
        Model("users_current", lambda m: users_current(spark, base_dir), "view"),
        Model("bookings_current", lambda m: bookings_current(spark, base_dir), "view"),
        Model("market_names", lambda m: first_line_names(m["markets"]), "view", ("markets",)),
        Model("bookings_daily_market",
              lambda m: daily_market_model(m["bookings_current"], m["market_names"], run_id),
              "table", ("bookings_current", "market_names")),
        Model("user_bookings",
              lambda m: m["bookings_current"].groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
              .join(m["users_current"].select("user_id", "country"), "user_id", "left"),
              "table", ("bookings_current", "users_current")),
        Model("bookings_upserted", lambda m: new_booking_rows(spark, base_dir), "incremental",
              unique_key=("booking_id",)),
    ]


def model_selection_run(spark: SparkSession, base_dir: str,
                        select: tuple[str, ...] = ("bookings_daily_market", "user_bookings",
                                                   "bookings_upserted"),
                        run_id: str = "run-0001") -> DataFrame:
    """One scheduled job running the selected booking models in dependency order."""
    store = TableStore(spark)
    return run_models(spark, booking_project(spark, base_dir, run_id), set(select), store, run_id)


def clone_bookings_changes(spark: SparkSession, base_dir: str,
                           clock: datetime = utc("2025-04-01 00:00:00")) -> DataFrame:
    """Update records derived from pending live bookings: copied, renamed, set to cancelled."""
    rep = Replication(spark, base_dir)
    pending = bookings_current(spark, base_dir).where(word_lower("status") == "pending")
    next_version = F.lit(rep.feed.agg(F.max("version")).first()[0] + 1).cast("bigint")
    cloned = generate.clone_rows(
        pending, include=["booking_id", "user_id", "status", "modified_at"],
        aliases={"modified_at": "source_modified_at"},
        overrides={"status": F.lit("cancelled")})
    return cloned.select("*", next_version.alias(VERSION), F.lit(0).cast("tinyint").alias(DELETED),
                         instant(clock).alias(SYNCED_AT))


def generate_users(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 0,
                   clock: datetime = utc("2025-03-01 00:00:00"),
                   overrides: dict | None = None) -> DataFrame:
    """Seeded synthetic users for the declared users schema, one per key 1..n."""
    rep = Replication(spark, base_dir)
    overrides = {"country": "NL"} if overrides is None else overrides
    if n is None:
        n = read_table(spark, base_dir, USERS, ["user_id"]).count()
    fields = rep.fields(USERS)
    not_null = {c.name for c in rep.declaration(USERS).columns if not c.nullable}
    rows = generate.generate_rows(spark, n, rep.keys(USERS)[0], fields, not_null, seed,
                                  clock.replace(tzinfo=None), overrides)
    return rows.select("*", F.col(rep.keys(USERS)[0]).cast("bigint").alias(VERSION),
                       F.lit(0).cast("tinyint").alias(DELETED), instant(clock).alias(SYNCED_AT))


COMPARED = ["user_id", "market_code", "ts", "amount", "currency", "status", "note", "modified_at"]


def snapshot_diff_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert and update records for bookings from the first snapshot and a later extract."""
    old = read_table(spark, base_dir, "bookings", ["booking_id", *COMPARED])
    new = new_booking_rows(spark, base_dir).select("booking_id", *COMPARED)
    o = old.select("booking_id", *[F.col(c).alias(f"_o_{c}") for c in COMPARED],
                   F.lit(True).alias("_found"))
    j = new.join(o, "booking_id", "left")
    diffs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_o_{c}")), F.lit(c))
                               for c in COMPARED]), lambda x: x.isNotNull())
    return (j.select("booking_id", F.col("_found"), diffs.alias("_d"))
            .where(F.col("_found").isNull() | (F.size("_d") > 0))
            .select("booking_id", F.when(F.col("_found").isNull(), "I").otherwise("U").alias("op"),
                    F.when(F.col("_found").isNull(), F.array().cast("array<string>"))
                    .otherwise(F.col("_d")).alias("changed")))

