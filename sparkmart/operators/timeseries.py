"""Time-series operators over ``(series..., ts, value)`` samples: counter rates, gauges, gaps.

Rates follow the counter rules: a drop is a restart, the increase over a window is the sum over
consecutive samples of the rise (or of the new value after a drop), and the rate divides it by
the time from the window's first to its last sample, with no extrapolation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


def clean_samples(samples: DataFrame, series: list[str], keep_null_values: bool = False) -> DataFrame:
    """Samples with copies counted once (one value per series and ts); NULL values dropped."""
    out = samples if keep_null_values else samples.where(F.col("value").isNotNull())
    return out.dropDuplicates([*series, "ts"])


def counter_steps(samples: DataFrame, series: list[str]) -> DataFrame:
    """Adds ``d``: each sample's increase over the previous one of its series, resets undone.

    The first sample of a series gets 0; ``reset`` flags samples lower than the previous one.
    """
    w = Window.partitionBy(*series).orderBy("ts")
    prev = F.lag("value").over(w)
    d = (F.when(prev.isNull(), F.lit(0.0))
         .when(F.col("value") >= prev, F.col("value") - prev)
         .otherwise(F.col("value")))
    return (samples.withColumn("d", d)
            .withColumn("reset", F.coalesce(F.col("value") < prev, F.lit(False))))


def trailing_rate(samples: DataFrame, series: list[str], window_s: int = 60) -> DataFrame:
    """Per sample: the counter's per-second rate over the trailing window ``(ts - w, ts]``."""
    steps = counter_steps(samples, series)
    cum_w = Window.partitionBy(*series).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    with_cum = steps.withColumn("_c", F.sum("d").over(cum_w)).withColumn("_t", F.unix_micros("ts"))
    frame = (Window.partitionBy(*series).orderBy("_t")
             .rangeBetween(-window_s * _US + 1, 0))
    first_c = F.first("_c").over(frame)
    first_t = F.first("_t").over(frame)
    n = F.count(F.lit(1)).over(frame)
    rate = F.when(n >= 2, (F.col("_c") - first_c) / ((F.col("_t") - first_t) / F.lit(float(_US))))
    return with_cum.select(*series, "ts", rate.alias("rate"))


def step_of(ts: Column, step_s: int = 60) -> Column:
    """The evaluation step a sample belongs to: the first whole step at or after it."""
    step_us = step_s * _US
    return F.timestamp_micros(F.ceil(F.unix_micros(ts) / F.lit(step_us)) * F.lit(step_us))


def gaps(samples: DataFrame, series: list[str], interval_s: float = 5.0,
         tolerance: float = 1.5) -> DataFrame:
    """Gaps between consecutive scrapes longer than ``tolerance`` intervals, with missed scrapes."""
    w = Window.partitionBy(*series).orderBy("ts")
    nxt = F.lead("ts").over(w)
    span_us = F.unix_micros(F.col("gap_end")) - F.unix_micros(F.col("gap_start"))
    return (samples.select(*series, F.col("ts").alias("gap_start"), nxt.alias("gap_end"))
            .where(F.col("gap_end").isNotNull())
            .where(span_us > F.lit(tolerance * interval_s * _US))
            .select(*series, "gap_start", "gap_end",
                    (F.round(span_us / F.lit(interval_s * _US), 0) - 1).cast("int").alias("missed")))


def gauge_series(samples: DataFrame, series: list[str], start, end, step_s: int = 60,
                 scale: float = 1.0) -> DataFrame:
    """A gauge selected by time range, its last sample per step, divided by ``scale``.

    Steps are whole multiples of ``step_s``; a step ``t`` takes the samples in ``(t - step, t]``.
    """
    chosen = samples.where((F.col("ts") >= F.lit(start)) & (F.col("ts") <= F.lit(end))
                           & F.col("value").isNotNull())
    return (chosen.groupBy(*series, step_of(F.col("ts"), step_s).alias("step_ts"))
            .agg((F.max_by("value", "ts") / F.lit(scale)).alias("value")))
