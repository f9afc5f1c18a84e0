"""Conforming rows to a declaration: typed casts with rejects, defaults, and the zero-null policy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions.values import amount_decimal
from sparkmart.spec import Declaration, value_range


def _typed(raw: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return raw
    if isinstance(source, T.StringType) and isinstance(target, T.DecimalType):
        return amount_decimal(raw, target)
    if isinstance(source, T.StringType):
        return F.trim(raw).try_cast(target)
    return raw.try_cast(target)


def conform(df: DataFrame, decl: Declaration, key: str) -> tuple[DataFrame, DataFrame]:
    """Cast the declared columns of ``df`` to their declared types.

    Returns ``(accepted, rejects)``. A row is rejected when a non-NULL value does not parse or fit
    its type, or a column declared not nullable is NULL; ``rejects`` holds one row per failing
    column with the key, the column name and the raw value as text. Undeclared columns are dropped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in decl.columns if c.name in types]
    typed, problems = [], []
    for c in present:
        raw = F.col(c.name)
        value = _typed(raw, types[c.name], c.spark_type)
        if limits := value_range(c.data_type):
            low, high = (F.lit(str(x)).cast(T.DecimalType(38, 0)) for x in limits)
            value = F.when(value.between(low, high), value)
        typed.append(value.alias(c.name))
        bad = raw.isNotNull() & value.isNull()
        if not c.nullable:
            bad = bad | raw.isNull()
        problems.append(F.when(bad, F.struct(F.lit(c.name).alias("column"),
                                             raw.cast("string").alias("value"))))
    checked = df.select(*typed, F.filter(F.array(*problems), lambda p: p.isNotNull()).alias("_p"),
                        F.col(key).alias("_key"))
    accepted = checked.where(F.size("_p") == 0).select(*[c.name for c in present])
    rejects = (checked.where(F.size("_p") > 0)
               .select(F.col("_key").alias(key), F.explode("_p").alias("p"))
               .select(key, "p.column", "p.value"))
    return accepted, rejects


def default_value(text: str | None, dtype: T.DataType, now: datetime) -> Column:
    """A declared default: a SQL literal, or ``now()`` for the given wall-clock time."""
    if text is None:
        return F.lit(None).cast(dtype)
    if text.strip().lower() == "now()":
        return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(dtype)
    return F.expr(text).cast(dtype)


def fill_defaults(df: DataFrame, decl: Declaration, now: datetime,
                  passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Every declared column filled in, in declared order, then the ``passthrough`` columns.

    A column the input lacks takes its default; so does a NULL in a column declared not
    nullable. Nullable columns keep NULL, and a column with no default stays NULL.
    """
    cols = []
    for c in decl.columns:
        dflt = default_value(c.default_value, c.spark_type, now)
        if c.name not in df.columns:
            cols.append(dflt.alias(c.name))
        elif c.nullable:
            cols.append(F.col(c.name))
        else:
            cols.append(F.coalesce(F.col(c.name), dflt).alias(c.name))
    return df.select(*cols, *[F.col(p) for p in passthrough])


def zero_value(dtype: T.DataType) -> Column:
    """The zero value of a type: empty text, 0, false, or the epoch for dates and times."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                          T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.lit(0))
    raise ValueError(f"no zero value for {dtype.simpleString()}")


def zero_nulls(df: DataFrame, nullable: bool = False) -> DataFrame:
    """Replication type policy: with ``nullable`` off every NULL becomes its type's zero value."""
    if nullable:
        return df
    return df.select(*[F.coalesce(F.col(f.name), zero_value(f.dataType)).alias(f.name)
                       for f in df.schema.fields])


def unbounded_numerics(df: DataFrame, as_string: bool = False, scale: int = 18) -> DataFrame:
    """Replication type policy for numerics without a declared precision.

    Decimal columns wider than Spark can hold exactly are kept as text when ``as_string``;
    otherwise they become ``decimal(38, scale)``, and values that do not fit become NULL.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType) or (isinstance(f.dataType, T.StringType)
                                                     and f.metadata.get("numeric")):
            out.append((c.cast("string") if as_string else c.try_cast(T.DecimalType(38, scale)))
                       .alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
