"""Synthetic rows for a schema, and rows cloned from a table with changes applied.

Generated values are arithmetic on a 64-bit hash of (row id, seed, column name), so each value
depends only on those three and the same parameters give the same rows however the work is
split across tasks.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPAN_US = 5 * 365 * 86_400_000_000  # generated times fall within five years before the clock


def _h(row_id: Column, seed: int, column: str) -> Column:
    """A non-negative 63-bit hash of (row id, seed, column)."""
    return F.abs(F.xxhash64(row_id, F.lit(seed), F.lit(column)) % F.lit(2**62))


def generated_value(row_id: Column, seed: int, field: T.StructField, clock: datetime,
                    nullable: bool) -> Column:
    h = _h(row_id, seed, field.name)
    t = field.dataType
    if isinstance(t, T.StringType):
        v = F.concat(F.lit(f"{field.name}_"), F.lower(F.hex(h)))
    elif isinstance(t, (T.ByteType, T.ShortType)):
        v = (h % F.lit(100)).cast(t)
    elif isinstance(t, (T.IntegerType, T.LongType)):
        v = (h % F.lit(1_000_000)).cast(t)
    elif isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
        v = ((h % F.lit(1_000_000)) / F.lit(100)).cast(t)
    elif isinstance(t, T.BooleanType):
        v = (h % F.lit(2)) == 1
    elif isinstance(t, T.DateType):
        v = F.date_sub(F.lit(clock.date()), (h % F.lit(5 * 365)).cast("int"))
    elif isinstance(t, T.TimestampNTZType):
        base = F.lit(clock.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
        v = F.timestamp_add("MICROSECOND", -(h % F.lit(_SPAN_US)), base)
    elif isinstance(t, T.TimestampType):
        utc_clock = clock if clock.tzinfo else clock.replace(tzinfo=timezone.utc)
        clock_us = int(utc_clock.timestamp() * 1_000_000)
        v = F.timestamp_micros(F.lit(clock_us) - h % F.lit(_SPAN_US))
    else:
        raise ValueError(f"cannot generate {t.simpleString()}")
    if nullable:
        v = F.when(_h(row_id, seed, field.name + "#null") % F.lit(10) != 0, v)
    return v.alias(field.name)


def generate_rows(spark: SparkSession, n: int, key: str, fields: list[T.StructField],
                  not_null: set[str], seed: int, clock: datetime,
                  overrides: dict | None = None) -> DataFrame:
    """Rows with keys 1..n; non-key columns hashed from (key, seed, column) unless overridden."""
    overrides = overrides or {}
    ids = spark.range(1, n + 1).select(F.col("id").alias(key))
    cols = []
    for f in fields:
        if f.name == key:
            cols.append(F.col(key).cast(f.dataType).alias(key))
        elif f.name in overrides:
            cols.append(F.lit(overrides[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(generated_value(F.col(key), seed, f, clock, f.name not in not_null))
    return ids.select(*cols)


def clone_rows(df: DataFrame, include: list[str] | None = None, exclude: list[str] | None = None,
               aliases: dict[str, str] | None = None,
               overrides: dict[str, Column] | None = None) -> DataFrame:
    """Copy rows: keep ``include`` columns, drop ``exclude``, rename by ``aliases``, then override."""
    out = df.select(*include) if include else df
    if exclude:
        out = out.drop(*exclude)
    if aliases:
        out = out.withColumnsRenamed(aliases)
    if overrides:
        out = out.withColumns(overrides)
    return out
