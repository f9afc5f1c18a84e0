"""Previous and next rows per key without putting a hot key's rows in one task.

A window partitioned by key sends every row of a key to one task, which fails when one key holds
a large share of the data. Here rows are range-partitioned on (key, order), so a hot key spans
many slices; the lag is taken within each (key, slice), and each slice's first row takes the
last row of the key's previous slice from per-slice summaries (at most one row per slice and
key). The range layout is written once so both passes see the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.resolve import null_safe_on
from sparkmart.session import checkpointed

_SLICE, _RN, _PREV, _CARRY = "__slice", "__rn", "__prev", "__carry"


def previous_value(df: DataFrame, keys: list[str], order: str, value: Column, name: str,
                   slices: int | None = None, descending: bool = False) -> DataFrame:
    """Adds ``name``: ``value`` on the previous row of the same key in ``order``.

    With ``descending`` the neighbour is the next row instead. NULL for a key's first row.
    """
    return _neighbour(df, keys, order, value, name, slices, descending, skip_nulls=False)


def last_known_value(df: DataFrame, keys: list[str], order: str, value: Column, name: str,
                     slices: int | None = None) -> DataFrame:
    """Adds ``name``: the last non-null ``value`` on an earlier row of the same key in ``order``."""
    return _neighbour(df, keys, order, value, name, slices, descending=False, skip_nulls=True)


def _neighbour(df: DataFrame, keys: list[str], order: str, value: Column, name: str,
               slices: int | None, descending: bool, skip_nulls: bool) -> DataFrame:
    spark = df.sparkSession
    n = slices or max(spark.sparkContext.defaultParallelism,
                      int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_col = F.col(order).desc() if descending else F.col(order).asc()
    ranged = (df.withColumn("__v", value)
              .repartitionByRange(n, *[F.col(k) for k in keys], order_col)
              .withColumn(_SLICE, F.spark_partition_id()))
    ranged = checkpointed(ranged)
    within_w = Window.partitionBy(*keys, _SLICE).orderBy(order_col)
    earlier = (Window.unboundedPreceding, -1)

    def before(column: str, window) -> Column:
        return (F.last(column, ignorenulls=True).over(window.rowsBetween(*earlier)) if skip_nulls
                else F.lag(column).over(window))

    within = (ranged.withColumn(_PREV, before("__v", within_w))
              .withColumn(_RN, F.row_number().over(within_w)))
    pick_last = F.min_by if descending else F.max_by
    # An order of NULL takes a row out of the choice.
    counted = F.when(F.col("__v").isNotNull(), F.col(order)) if skip_nulls else F.col(order)
    last = ranged.groupBy(*keys, _SLICE).agg(pick_last("__v", counted).alias("__last"))
    carry = (last.withColumn(_CARRY, before("__last", Window.partitionBy(*keys).orderBy(_SLICE)))
             .select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col(_SLICE).alias("__s"), _CARRY))
    right = carry.select(*[F.col(f"__k_{k}").alias(k) for k in keys], "__s", _CARRY)
    cond = null_safe_on(within, right, keys) & (within[_SLICE] == right["__s"])
    joined = within.join(right, cond, "left")
    out = joined.select(within["*"], right[_CARRY])
    found = (F.coalesce(_PREV, _CARRY) if skip_nulls
             else F.when(F.col(_RN) == 1, F.col(_CARRY)).otherwise(F.col(_PREV)))
    return (out.withColumn(name, found)
            .drop(_SLICE, _RN, _PREV, _CARRY, "__v"))
