"""Tables stored in key order, so that key and key-range reads skip unrelated files.

Rows are range-partitioned on the key and sorted within each partition, giving one file per key
range with disjoint, ascending ranges; parquet min/max statistics then let a range filter skip
every file and row group outside the range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_sorted(df: DataFrame, keys: list[str], folder: str, rows_per_file: int = 1_000_000,
                 row_estimate: int | None = None) -> None:
    """Write ``df`` ordered by ``keys`` as files with disjoint, ascending key ranges."""
    n = row_estimate if row_estimate is not None else df.count()
    files = max(1, math.ceil(n / rows_per_file))
    (df.repartitionByRange(files, *keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").parquet(folder))


def rank_bits(df: DataFrame, key: str, bits: int) -> Column:
    """Where a number or time stands among all values of its column, 0 to ``2 ** bits - 1``.

    The bounds are approximate quantiles, so equally many rows have each rank; nulls come first.
    """
    kind = df.schema[key].dataType
    value = (F.unix_micros(F.col(key).cast("timestamp")) if isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType))
             else F.col(key)).cast("double")
    size = 1 << bits
    bounds = df.agg(F.percentile_approx(value, [i / size for i in range(1, size)], 20 * size)).first()[0]
    if bounds is None:
        return F.lit(0)
    listed = F.array(*[F.lit(float(b)) for b in bounds])
    # A binary search for the number of bounds at or under the value.
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(bits))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.element_at(listed, at + step) <= value, at + step).otherwise(at))


def write_clustered(df: DataFrame, keys: list[str], folder: str, rows_per_file: int = 1_000_000,
                    bits: int = 6) -> None:
    """Write ``df`` so that range reads on any of several ``keys`` skip most files.

    Rows follow a space-filling curve: the bits of their ranks in all keys, interleaved. So a file
    holds a small range of every key, and not only of the first.
    """
    ranks = [rank_bits(df, key, bits) for key in keys]
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for i, rank in enumerate(ranks):
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1).cast("long"), bit * len(keys) + i)
    files = max(1, math.ceil(df.count() / rows_per_file))
    (df.withColumn("_place", place).repartitionByRange(files, "_place").sortWithinPartitions("_place")
     .drop("_place").write.mode("errorifexists").parquet(folder))


def read_range(spark, folder: str, key: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= key <= hi``; the filter reaches the scan and skips other files."""
    return spark.read.parquet(folder).where((F.col(key) >= lo) & (F.col(key) <= hi))
