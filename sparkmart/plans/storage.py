"""Storage jobs: loading, appending, reloading, sorting, deleting and conforming stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions import word_lower
from sparkmart.operators import conform as conform_ops
from sparkmart.operators import models
from sparkmart.plans.common import Replication
from sparkmart.plans.replication import BOOKINGS, USERS
from sparkmart.session import run_folder
from sparkmart.sources import seed, sorted_store
from sparkmart.sources.store import TableStore
from sparkmart.sources.tables import read_table
from sparkmart.spec import SYSTEM_COLUMNS

BOOKING_COLUMNS = ["booking_id", "user_id", "market_code", "ts", "amount", "currency", "status",
                   "note", "modified_at"]

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = (
    "bookings_append_load",
    "bookings_reload",
    "bookings_sorted_store",
    "bookings_clustered_store",
    "replica_storage_pruning",
    "delete_cancelled_bookings",
    "bookings_conform",
    "users_fill_defaults",
    "users_replica_zero_nulls",
    "seed_markets_load",
)


def bookings_append_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the second bookings extract to a table created from bookings, by column name.

    The extract's extra column is not part of the table and is left out. The insert is one job,
    so on any error nothing is written and the table keeps its rows.
    """
    store = TableStore(spark)
    store.replace("bookings", read_table(spark, base_dir, "bookings"))
    return store.append("bookings", read_table(spark, base_dir, "booking_batch"))


def bookings_reload(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Create ``bookings_copy`` from bookings if absent, then empty it and load the extract.

    Running the sequence again on the same store gives the same table: the create is skipped and
    the reload replaces the contents.
    """
    store = store or TableStore(spark)
    store.create_if_absent("bookings_copy", read_table(spark, base_dir, "bookings"))
    store.truncate("bookings_copy")
    return store.append("bookings_copy", read_table(spark, base_dir, "booking_batch"))


def bookings_sorted_store(spark: SparkSession, base_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Store bookings ordered by key in files with disjoint, ascending key ranges; read it back."""
    folder = run_folder(spark, "bookings-sorted")
    sorted_store.write_sorted(read_table(spark, base_dir, "bookings"), ["booking_id"], folder,
                              rows_per_file=rows_per_file)
    return spark.read.parquet(folder)


def bookings_clustered_store(spark: SparkSession, base_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Store bookings so that reads by user and reads by service time both skip most files; read it back."""
    folder = run_folder(spark, "bookings-clustered")
    sorted_store.write_clustered(read_table(spark, base_dir, "bookings"), ["user_id", "ts"], folder, rows_per_file)
    return spark.read.parquet(folder)


def replica_storage_pruning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored folders that no table or manifest needs any more, with their size; nothing is removed.

    A folder is needed if a named one is the same, lies above it or lies below it. So folders are
    matched through all folders above them, and never in pairs.
    """
    def above(path: Column) -> Column:
        """The path itself and all that lie above it."""
        parts = F.split(path, "/")
        return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))

    named = read_table(spark, base_dir, "folder_references").select(
        F.explode("folders").alias("named")).select(F.regexp_replace("named", "/+$", "").alias("named")).where("named is not null").distinct()
    folders = read_table(spark, base_dir, "stored_files").groupBy(
        "destination_table", F.regexp_replace("path", "/[^/]*$", "").alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("size_bytes"), F.max("modified_at").alias("last_written"))
    inside = folders.select("folder", F.explode(above(F.col("folder"))).alias("named")).join(named, "named").select("folder")
    holding = named.select(F.explode(above(F.col("named"))).alias("folder"))
    return folders.join(inside.union(holding).distinct(), "folder", "left_anti").select(
        "destination_table", "folder", "files", "size_bytes", "last_written")


def delete_cancelled_bookings(spark: SparkSession, base_dir: str,
                              cutoff: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Delete cancelled bookings served before ``cutoff`` from the stored table.

    Only rows where the predicate is true go; rows where it is unknown (no service time) stay.
    Bookings are stored by month of service, so months from the cutoff on keep their files.
    """
    store = TableStore(spark)
    month = F.coalesce(F.year("ts") * 100 + F.month("ts"), F.lit(0))
    bookings = read_table(spark, base_dir, "bookings").withColumn("_month", month)
    store.replace("bookings", bookings.hint("rebalance", F.col("_month")), partition_by=["_month"])
    predicate = ((word_lower("status") == "cancelled")
                 & (F.col("ts") < F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")))
    return models.delete_where(store, "bookings", predicate, "_month").drop("_month")


def bookings_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast bookings to their declared types; rows that do not fit go to a reject table."""
    rep = Replication(spark, base_dir)
    decl = rep.declaration(BOOKINGS)
    accepted, rejects = conform_ops.conform(read_table(spark, base_dir, "bookings"), decl,
                                            "booking_id")
    TableStore(spark).replace("bookings_rejects", rejects)
    return accepted


def users_fill_defaults(spark: SparkSession, base_dir: str,
                        now: datetime = datetime(2025, 4, 1)) -> DataFrame:
    """The users replica log inserted into the declared table, defaults filled in."""
    rep = Replication(spark, base_dir)
    return conform_ops.fill_defaults(rep.log(USERS), rep.declaration(USERS), now,
                                     passthrough=SYSTEM_COLUMNS)


def users_replica_zero_nulls(spark: SparkSession, base_dir: str, nullable: bool = False) -> DataFrame:
    """The users snapshot under the replication type policy with nullable columns off."""
    rep = Replication(spark, base_dir)
    return conform_ops.zero_nulls(rep.snapshot(USERS), nullable=nullable)


# Column types of the markets seed file.
MARKET_TYPES = {"market_code": T.StringType(), "market_name": T.StringType(),
                "region": T.StringType(), "vat_rate": T.DoubleType()}


def markets(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected lines of the markets seed file."""
    lines = (read_table(spark, base_dir, "seed_lines").where(F.col("file_name") == "markets.csv")
             .dropDuplicates(["file_name", "line_no"]))  # rows equal in file and line are copies
    return seed.load_seed(lines, MARKET_TYPES, sep=";")


def seed_markets_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the markets seed file into the ``markets`` table; bad lines go to quarantine."""
    accepted, rejected = markets(spark, base_dir)
    store = TableStore(spark)
    store.replace("markets_rejects", rejected)
    return store.replace("markets", accepted)
