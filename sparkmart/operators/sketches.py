"""Distinct counts over any period, from one small mergeable summary for each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Summaries have at most 2 ** PRECISION bytes; estimates are off by 0.8 % (one standard deviation).
PRECISION = 14
PERIODS = ("week", "month", "year")


def daily_summaries(rows: DataFrame, day: Column, value: str) -> DataFrame:
    """One ``summary`` of the distinct values of each ``day``; rows without either are left out."""
    known = rows.select(day.alias("day"), value).where(F.col("day").isNotNull() & F.col(value).isNotNull())
    return known.groupBy("day").agg(F.hll_sketch_agg(value, PRECISION).alias("summary"))


def distinct_by_period(summaries: DataFrame, name: str) -> DataFrame:
    """Distinct values of each week (from Monday), month and year that has a summarised day."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in PERIODS])
    return (summaries.select(F.explode(starts).alias("in"), "summary").groupBy("in.period", "in.start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias(name)))
