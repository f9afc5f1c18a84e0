"""Silences of event sources that are usually busy then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.sequence import previous_value

HOUR = 3_600_000_000


def hours_of_day(first: Column, last: Column, hour: Column) -> Column:
    """How many of the hours ``first`` to ``last``, counted from the epoch, are that hour of their day."""
    return F.greatest(F.floor((last - hour) / 24) - F.floor((first - 1 - hour) / 24), F.lit(0))


def unusual_gaps(events: DataFrame, source: str, ts: str, least: float) -> DataFrame:
    """Gaps in which a source would usually have had ``least`` events or more.

    Equal times of a source are one event. A source's usual rate is told for each hour of the day (UTC),
    from all whole hours between its first event and its last. ``expected`` adds up the rates of the
    whole hours without events between two events, or from the last one to the latest of any source; then
    ``gap_end`` is null. Only one row for each hour with events is compared with its neighbour.
    """
    at = F.unix_micros(ts)
    hours = events.select(source, at.alias("at")).where(F.col("at").isNotNull()).distinct().groupBy(
        source, F.floor(F.col("at") / HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    latest = F.lit(events.agg(F.max(at)).first()[0]).cast("bigint")

    spans = hours.groupBy(source).agg(F.min("first").alias("begin"), F.max("last").alias("end")).select(
        F.col(source).alias("_source"), F.ceil(F.col("begin") / HOUR).alias("from"),
        (F.floor(F.col("end") / HOUR) - 1).alias("to"))
    whole = hours.join(spans, F.col(source).eqNullSafe(F.col("_source"))).where(F.col("hour").between(F.col("from"), F.col("to")))
    counts = whole.groupBy("_source", "from", "to", F.pmod("hour", F.lit(24)).alias("of_day")).agg(F.sum("n").alias("n"))
    number = hours_of_day(F.col("from"), F.col("to"), F.col("of_day"))
    rates = counts.groupBy("_source").agg(F.collect_list(F.struct("of_day", (F.col("n") / number).alias("rate"))).alias("rates"))

    gaps = previous_value(hours, [source], "hour", F.col("first"), "next", descending=True)
    begin, end = F.col("hour") + 1, F.floor(F.coalesce("next", latest) / HOUR) - 1
    gaps = gaps.where(begin <= end).join(rates, F.col(source).eqNullSafe(F.col("_source")))
    expected = F.aggregate("rates", F.lit(0.0), lambda sum_, r: sum_ + r["rate"] * hours_of_day(begin, end, r["of_day"]))
    return gaps.select(source, F.timestamp_micros("last").alias("gap_start"), F.timestamp_micros("next").alias("gap_end"),
                       F.round(expected, 6).alias("expected")).where(F.col("expected") >= least)
