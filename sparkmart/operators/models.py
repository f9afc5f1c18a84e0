"""Model materializations: views, tables, incremental appends and upserts, range slices, history.

A model is a function returning a DataFrame; these operators decide how its result is stored.
Writes go through a ``TableStore``, so replacing a table never leaves it half written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.resolve import BUCKET, key_bucket, null_safe_on, top_per_key
from sparkmart.operators.sequence import previous_value
from sparkmart.sources.store import align_to
from sparkmart.spec import RUN_ID

SCHEMA_CHANGE_MODES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


class SchemaChangeError(ValueError):
    """An incremental run whose source columns differ from the target's, in ``fail`` mode."""


def schema_name(custom: str | None, default: str) -> str:
    """The schema a model is published in: a custom name trimmed and used as it is (no prefix),
    else the default."""
    return custom.strip() if custom and custom.strip() else default


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view other models can read by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def latest_by(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Exact copies removed, then per key the row with the greatest ``order_col``."""
    return top_per_key(df.dropDuplicates(), keys, primary=[order_col])


def incremental_append(store, name: str, source: DataFrame, cursor: str) -> DataFrame:
    """Append the source rows past the target's high-water mark; the first run builds all."""
    if not store.exists(name):
        return store.replace(name, source)
    target = store.read(name)
    # The mark stays in Spark's own text form, so no time zone is applied on the way back.
    mark = target.agg(F.max(cursor).cast("string")).first()[0]
    mark_type = target.schema[cursor].dataType
    fresh = source if mark is None else source.where(F.col(cursor) > F.lit(mark).cast(mark_type))
    return store.append(name, fresh)


def conformed_columns(target: DataFrame, new: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    """Both with the columns that the target has after an incremental run in a schema change mode."""
    if mode not in SCHEMA_CHANGE_MODES:
        raise ValueError(f"unknown schema change mode {mode!r}")
    added = [c for c in new.columns if c not in target.columns]
    removed = [c for c in target.columns if c not in new.columns]
    types = {f.name: f.dataType for f in (*new.schema.fields, *target.schema.fields)}
    if mode == "ignore":
        return target, _with_columns(new, target.columns, types)
    if mode == "fail":
        if added or removed:
            raise SchemaChangeError(
                f"source columns changed: added {added or '[]'}, removed {removed or '[]'}")
        return target, new
    if mode == "append_new_columns":
        columns = [*target.columns, *added]
        return _with_columns(target, columns, types), _with_columns(new, columns, types)
    return _with_columns(target, new.columns, types), new


def _with_columns(df: DataFrame, columns: list[str], types: dict) -> DataFrame:
    """``df`` with exactly these columns; those that it lacks are NULL."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
                       for c in columns])


def replace_in_buckets(store, name: str, rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Replace a table and store it in hash buckets of its keys, for upserts of only some of them.

    The number of buckets stays with the table until it is replaced as a whole again.
    """
    dealt = rows.withColumn(BUCKET, key_bucket(keys, buckets)).repartition(buckets, BUCKET)
    store.replace(name, dealt, partition_by=[BUCKET])
    store.set_property(name, "key_buckets", str(buckets))
    return store.read(name).drop(BUCKET)


def incremental_upsert(store, name: str, new: DataFrame, keys: list[str],
                       on_schema_change: str = "ignore") -> DataFrame:
    """New rows replace every target row with the same key; the first run builds all.

    Of a table stored by ``replace_in_buckets`` only the buckets with new rows are read and
    rewritten, others as a whole. Either way new files are complete before the table is pointed at
    them, so a failed run leaves the target readable. Running the same upsert twice gives the same
    table.
    """
    if not store.exists(name):
        return store.replace(name, new)
    stored = store.read(name)
    target, new = conformed_columns(stored.drop(BUCKET), new, on_schema_change)
    new = new.select(*target.columns)
    if BUCKET not in stored.columns:
        return store.replace(name, _merged(target, new, keys))
    buckets = int(store.property(name, "key_buckets"))
    if set(stored.columns) - {BUCKET, *target.columns}:
        # Columns that go are in every file.
        return replace_in_buckets(store, name, _merged(target, new, keys), keys, buckets)
    store.add_columns(name, [f for f in target.schema.fields if f.name not in stored.columns])
    # Keys of another type would fall into other buckets.
    new = align_to(new, target.schema).withColumn(BUCKET, key_bucket(keys, buckets))
    touched = sorted(r[0] for r in new.select(BUCKET).distinct().collect())
    if touched:
        merged = _merged(store.read(name).where(F.col(BUCKET).isin(*touched)), new, keys)
        store.replace_partitions(name, merged.repartition(len(touched), BUCKET), BUCKET, touched)
    return store.read(name).drop(BUCKET)


def _merged(target: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The new rows, and those of the target whose keys they lack."""
    new_keys = new.select(*keys).distinct()
    return target.join(new_keys, null_safe_on(target, new_keys, keys), "left_anti").unionByName(new)


def delete_where(store, name: str, predicate: Column, part: str) -> DataFrame:
    """Delete the rows for which ``predicate`` is true from a table partitioned by ``part``.

    Only partitions with such rows are rewritten, and pointed at their new files once these are
    complete. Rows where the predicate is unknown stay. Deleting again changes nothing.
    """
    stored, gone = store.read(name), F.coalesce(predicate, F.lit(False))
    touched = sorted(r[0] for r in stored.where(gone).select(part).distinct().collect())
    if not touched:
        return stored
    return store.replace_partitions(name, stored.where(F.col(part).isin(*touched) & ~gone), part, touched)


def range_slice(ts: Column, range_min: datetime, size_days: int) -> Column:
    """Slice number of a time: ``floor((ts - range_min) / size)``."""
    size_us = size_days * 86_400_000_000
    lo = F.lit(range_min.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    delta = F.timestamp_diff("MICROSECOND", lo, ts)  # wall-clock difference, no time zone
    return F.floor(delta / F.lit(size_us)).cast("int")


def build_slices(store, name: str, rows: DataFrame, slices: list[int] | None = None) -> DataFrame:
    """Write model rows (with a ``slice`` column) partitioned by slice.

    Only the slices present are replaced; with ``slices`` exactly those are rebuilt, also to
    nothing where they have no rows any more, and every other stored slice is left alone.
    """
    if slices is None:
        return store.overwrite_partitions(name, rows, ["slice"])
    return store.replace_partitions(name, rows.where(F.col("slice").isin(*slices)), "slice", slices)


def changed_slices(before: DataFrame, after: DataFrame, keys: list[str], compared: list[str], ts: str,
                   range_min: datetime, size_days: int) -> list[int]:
    """Slices that a batch of changed rows touches: those that a row was in, and is in now.

    ``after`` has one new row for each key that may have changed. Rows equal to the stored one in
    the ``compared`` columns touch none.
    """
    old = before.select(*keys, F.struct(*compared).alias("_old"), F.col(ts).alias("_old_ts"), F.lit(True).alias("_known"))
    new = after.select(*keys, F.struct(*compared).alias("_new"), F.col(ts).alias("_new_ts"))
    pairs = new.join(old, null_safe_on(new, old, keys), "left")
    changed = pairs.where(F.col("_known").isNull() | ~F.col("_new").eqNullSafe(F.col("_old")))
    slices = F.array(*[range_slice(F.col(c), range_min, size_days) for c in ("_old_ts", "_new_ts")])
    found = changed.select(F.explode(slices).alias("slice")).where("slice is not null").distinct().collect()
    return sorted(r["slice"] for r in found)


def history_intervals(history: DataFrame, keys: list[str], tracked: list[str], version: str,
                      deleted: str, start: str) -> DataFrame:
    """Type-2 intervals from a versioned history.

    A live row opens an interval unless the key's row directly before it is live too and has equal
    tracked columns (NULL equal to NULL); so a row inserted again after a delete opens one. An
    interval ends at the start of the key's next opening row or tombstone. Neighbouring rows are
    found without sending a key's whole history to one task, so a key with a huge history is split
    across tasks.
    """
    row = F.struct(F.col(deleted).alias("_gone"), *[F.col(c) for c in tracked])
    live = previous_value(history, keys, version, row, "_prev")
    opens = (F.col(deleted) == 0) & ~F.col("_prev").eqNullSafe(row)
    live = live.withColumn("_opens", opens).drop("_prev")
    opened = live.where(F.col("_opens") | (F.col(deleted) == 1))
    events = previous_value(opened, keys, version, F.col(start),
                            "valid_to", descending=True)
    return (events.where(F.col("_opens"))
            .select(*keys, F.col(version).alias("from_version"),
                    F.col(start).alias("valid_from"), "valid_to", *tracked,
                    F.col("valid_to").isNull().alias("is_current")))


def stamp_run(df: DataFrame, run_id: str) -> DataFrame:
    """Stamp every row with the run that wrote it."""
    return df.withColumn(RUN_ID, F.lit(run_id))


def rows_per_run(df: DataFrame, model: str) -> DataFrame:
    """Rows written per model and run id."""
    return (df.groupBy(RUN_ID).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(model).alias("model"), F.col(RUN_ID).alias("run_id"), "rows"))
