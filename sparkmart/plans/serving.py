"""Queries over the current replicas: joins, roll-ups, masked and serialised views, exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import apply_masking, date_id, json_string, row_json, word_lower
from sparkmart.functions.values import trimmed
from sparkmart.operators import aggregate, exact_sum, resolve, sketches
from sparkmart.plans.common import Replication
from sparkmart.plans.replication import BOOKINGS, USERS, bookings_current, typed_bookings, users_current
from sparkmart.session import run_folder
from sparkmart.sources import export
from sparkmart.sources.store import TableStore
from sparkmart.sources.tables import read_table
from sparkmart.spec import DELETED

USERS_CURRENT_COLUMNS = ["user_id", "username", "email", "age", "country", "created_at",
                         "modified_at", "_version", "_synced_at"]

# How a booking status decodes into a status group; anything else is 'other'.
STATUS_GROUPS = {"pending": "open", "confirmed": "done", "cancelled": "void", "refunded": "void"}

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = (
    "bookings_date_keys",
    "users_masked_model",
    "users_json_text",
    "api_records_export",
    "user_documents",
    "bookings_param_query",
    "bookings_users_join",
    "user_booking_counts_outer",
    "bookings_subtotals",
    "orphan_bookings",
    "distinct_bookers_by_period",
    "unbounded_amount_totals",
)


def status_group(c) -> F.Column:
    s = word_lower(c)
    out = None
    for status, group in STATUS_GROUPS.items():
        out = F.when(s == status, group) if out is None else out.when(s == status, group)
    return out.otherwise("other")


def bookings_date_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer date keys of each booking's service time, eight-digit and six-digit forms."""
    b = read_table(spark, base_dir, "bookings", ["booking_id", "ts"])
    return b.select("booking_id", date_id("ts").alias("date_id"),
                    date_id("ts", short=True).alias("date_id_short"))


def users_masked_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current users with each column masked by the policy its declaration names."""
    rep = Replication(spark, base_dir)
    decl = rep.declaration(USERS)
    policies = {c.name: c.masking_policy for c in decl.columns}
    return apply_masking(users_current(spark, base_dir), policies)


def users_json_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live user as a JSON object, and its country as a JSON scalar (``null`` for NULL)."""
    cur = users_current(spark, base_dir)
    return cur.select("user_id", row_json(*USERS_CURRENT_COLUMNS).alias("row_json"),
                      json_string("country").alias("country_json"))


def api_records_export(spark: SparkSession, base_dir: str, country: str = "NL") -> DataFrame:
    """Export the live users of a country as JSON lines, and read the records back."""
    cur = users_current(spark, base_dir)
    chosen = cur.where(F.upper(F.trim(F.col("country"))) == F.lit(country))
    folder = run_folder(spark, "export")
    export.write_records(chosen.select(*USERS_CURRENT_COLUMNS), folder)
    return export.read_records(spark, folder, key="user_id", key_type="bigint")


def user_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested document per live user: profile, live bookings, and their number per status.

    The documents are stored as a table with nested types and exported as JSON, one record each.
    """
    users = users_current(spark, base_dir).select(
        "user_id", F.struct("username", "email", "country").alias("profile"))
    booking = F.struct("booking_id", "ts", "amount", "status")
    # Grouped by status first: what meets for a user is one row for each status.
    by_status = (bookings_current(spark, base_dir).where(F.col("user_id").isNotNull())
                 .groupBy("user_id", "status")
                 .agg(F.collect_list(booking).alias("bookings"), F.count(F.lit(1)).alias("n")))
    per_user = by_status.groupBy("user_id").agg(
        F.sort_array(F.flatten(F.collect_list("bookings"))).alias("bookings"),
        F.map_from_entries(F.filter(F.collect_list(F.struct("status", "n")),
                                    lambda s: s["status"].isNotNull())).alias("by_status"))
    documents = users.join(per_user, "user_id", "left")
    types = per_user.schema
    documents = documents.select(
        "user_id", "profile",
        F.coalesce("bookings", F.array().cast(types["bookings"].dataType)).alias("bookings"),
        F.coalesce("by_status", F.create_map().cast(types["by_status"].dataType)).alias("by_status"))
    stored = TableStore(spark).replace("user_documents", documents)
    export.write_records(stored, run_folder(spark, "user-documents"))
    return stored


def bookings_param_query(spark: SparkSession, base_dir: str, table: str = "bookings",
                         columns: tuple[str, ...] = ("booking_id", "user_id", "amount"),
                         statuses: tuple[str, ...] = ("confirmed", "pending"),
                         since: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """A notebook query with a caller-chosen column list and bound parameters.

    The table name is bound as an identifier and the values as typed parameters; nothing the
    caller passes is spliced into the query text.
    """
    read_table(spark, base_dir, "bookings").createOrReplaceTempView("bookings")
    text = ("SELECT * FROM IDENTIFIER(:table) "
            "WHERE array_contains(:statuses, status) AND ts >= CAST(:since AS TIMESTAMP_NTZ)")
    df = spark.sql(text, args={"table": table, "statuses": F.array(*[F.lit(s) for s in statuses]),
                               "since": since.strftime("%Y-%m-%d %H:%M:%S.%f")})
    return df.select(*columns)


def bookings_users_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matching pair of live booking and live user, with the status decoded into a group.

    A hot user is handled by adaptive skew-join splitting; a small user side is broadcast at
    run time by adaptive execution once its size is measured.
    """
    b = bookings_current(spark, base_dir).select("booking_id", "user_id", "status")
    u = users_current(spark, base_dir).select("user_id", "username", "country")
    return (b.join(u, "user_id", "inner")
            .select("booking_id", "user_id", "username", "country",
                    status_group(F.col("status")).alias("status_group")))


def user_booking_counts_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live bookings per user from a full outer join; unmatched sides are NULL.

    Bookings are counted per user before the join, so a hot user is one row by then.
    """
    b = (bookings_current(spark, base_dir).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("n")))
    u = users_current(spark, base_dir).select("user_id", "username")
    j = u.join(b, u.user_id == b.user_id, "full_outer")
    return j.select(F.coalesce(u.user_id, b.user_id).alias("user_id"), u.username,
                    F.coalesce(b.n, F.lit(0)).cast("bigint").alias("n_bookings"))


def bookings_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolled-up live booking counts and amounts by market, currency and status.

    ``level`` counts the rolled-up keys, telling a rolled-up NULL from a data NULL.
    """
    b = bookings_current(spark, base_dir).select(
        F.upper(F.trim("market_code")).alias("market"), "currency",
        F.lower(F.trim("status")).alias("status"), "amount")
    out = aggregate.subtotals(b, ["market", "currency", "status"],
                              [F.count(F.lit(1)).alias("n"),
                               F.sum("amount").cast("decimal(38,2)").alias("amount_total")])
    return out.select("market", "currency", "status", "level", "n", "amount_total")


def orphan_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live bookings whose user is not live: 'deleted' users versus users that never existed."""
    rep = Replication(spark, base_dir)
    users_latest = resolve.latest(rep.candidates(USERS), rep.keys(USERS)).select("user_id", DELETED)
    live = typed_bookings(resolve.current(rep.candidates(BOOKINGS), rep.keys(BOOKINGS)))
    b = live.where(F.col("user_id").isNotNull()).select("booking_id", "user_id")
    j = b.join(users_latest, "user_id", "left")
    return (j.where(F.col(DELETED).isNull() | (F.col(DELETED) == 1))
            .select("booking_id", "user_id",
                    F.when(F.col(DELETED) == 1, "deleted").otherwise("never_existed").alias("reason")))


def distinct_bookers_by_period(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """About how many users have live bookings in each week, month and year.

    One small summary is stored for each service day, in the table ``daily_bookers``, and all periods are
    answered from those. So a day that changes asks for one new summary only.
    """
    bookings = bookings_current(spark, base_dir)
    stored = (store or TableStore(spark)).replace(
        "daily_bookers", sketches.daily_summaries(bookings, F.to_date("ts"), "user_id"))
    return sketches.distinct_by_period(stored, "users")


def unbounded_amount_totals(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Exact sum of live bookings' amounts per currency, with amounts replicated as text.

    Amounts may have any number of digits. Texts that are no number count as bookings only.
    """
    rep = Replication(spark, base_dir)
    live = resolve.current(rep.candidates(BOOKINGS), rep.keys(BOOKINGS))
    stored = (store or TableStore(spark)).replace("bookings", live)
    totals = exact_sum.exact_totals(stored.select("currency", trimmed("amount").alias("amount")), ["currency"], "amount")
    return totals.select("currency", F.col("rows").alias("bookings"), F.col("numbers").alias("amounts"), "total")
