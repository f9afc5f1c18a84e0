"""Container metric jobs: CPU rates, dashboards, restarts, scrape gaps, memory peaks, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import utc_date
from sparkmart.operators import timeseries as ts_ops
from sparkmart.sources.tables import read_table

CPU = "cpu_seconds_total"
MEMORY = "memory_rss_bytes"
BYTES_PER_MB = 1_000_000.0

# The named jobs of this module, each a function of (spark, base_dir).
JOBS = (
    "cpu_rate_per_sample",
    "container_dashboard",
    "container_restarts",
    "scrape_gaps",
    "memory_daily_peaks",
    "approx_memory_quantiles",
)


def _samples(spark, base_dir, metric: str | None = None, keep_null_values: bool = False) -> DataFrame:
    s = read_table(spark, base_dir, "metric_samples", ["ts", "container", "metric", "value"])
    if metric is not None:
        s = s.where(F.col("metric") == metric)
    return ts_ops.clean_samples(s, ["container", "metric"], keep_null_values)


def cpu_rate_per_sample(spark: SparkSession, base_dir: str, window_s: int = 60) -> DataFrame:
    """Per CPU sample: the counter's per-second rate over the trailing minute, resets undone."""
    cpu = _samples(spark, base_dir, CPU).select("container", "ts", "value")
    return ts_ops.trailing_rate(cpu, ["container"], window_s)


def container_dashboard(spark: SparkSession, base_dir: str, step_s: int = 60) -> DataFrame:
    """Per container and whole-minute step: CPU rate over the step's window and memory in MB.

    Each sample falls in exactly one window ``(t - 60 s, t]``, so one grouping evaluates every
    step; a window's counter increase is the sum of the steps between its consecutive samples.
    """
    samples = _samples(spark, base_dir)
    cpu = ts_ops.counter_steps(samples.where(F.col("metric") == CPU), ["container"])
    mem = samples.where(F.col("metric") == MEMORY).withColumn("d", F.lit(None).cast("double"))
    rows = cpu.drop("reset").unionByName(mem).withColumn("step_ts", ts_ops.step_of(F.col("ts"), step_s))
    is_cpu = F.col("metric") == CPU
    t_us = F.unix_micros("ts")
    agg = rows.groupBy("container", "step_ts").agg(
        F.count_if(is_cpu).alias("n_cpu"),
        F.sum(F.when(is_cpu, F.col("d"))).alias("sum_d"),
        F.min_by(F.when(is_cpu, F.col("d")), F.when(is_cpu, t_us)).alias("first_d"),
        F.min(F.when(is_cpu, t_us)).alias("t0"),
        F.max(F.when(is_cpu, t_us)).alias("t1"),
        F.max_by(F.when(~is_cpu, F.col("value")), F.when(~is_cpu, t_us)).alias("mem"))
    rate = F.when(F.col("n_cpu") >= 2, (F.col("sum_d") - F.col("first_d"))
                  / ((F.col("t1") - F.col("t0")) / F.lit(1_000_000.0)))
    return agg.select("container", "step_ts", rate.alias("cpu_rate"),
                      (F.col("mem") / F.lit(BYTES_PER_MB)).alias("memory_mb"))


def container_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restarts of each container, seen as resets of its CPU counter, with samples and span."""
    cpu = ts_ops.counter_steps(_samples(spark, base_dir, CPU), ["container"])
    return cpu.groupBy("container").agg(
        F.count_if("reset").alias("resets"), F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def scrape_gaps(spark: SparkSession, base_dir: str, interval_s: float = 5.0) -> DataFrame:
    """Gaps between consecutive scrapes of a series longer than one and a half intervals."""
    scrapes = _samples(spark, base_dir, keep_null_values=True).select("container", "metric", "ts")
    return ts_ops.gaps(scrapes, ["container", "metric"], interval_s)


def memory_daily_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak (with its earliest time) and mean resident memory per container and UTC day."""
    mem = _samples(spark, base_dir, MEMORY)
    return (mem.groupBy("container", utc_date("ts").alias("day"))
            .agg((F.max("value") / F.lit(BYTES_PER_MB)).alias("peak_mb"),
                 F.max_by("ts", F.struct(F.col("value"), -F.unix_micros("ts"))).alias("peak_ts"),
                 (F.avg("value") / F.lit(BYTES_PER_MB)).alias("mean_mb"),
                 F.count(F.lit(1)).alias("samples")))


def approx_memory_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each container's resident memory.

    The rank error of each value is at most ``n / accuracy``.
    """
    mem = _samples(spark, base_dir, MEMORY)
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (mem.groupBy("container").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("container", "n", F.col("q")[0].alias("p50_bytes"),
                    F.col("q")[1].alias("p95_bytes"), F.col("q")[2].alias("p99_bytes")))
