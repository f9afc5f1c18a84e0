"""Exact sums of numbers kept as text, of any length.

A number is cut into parts of 18 digits on both sides of its point. Parts of equal place are added up by
the ordinary sum, so nothing but one total for each place and group is left to put together.
"""

from __future__ import annotations

from decimal import MAX_EMAX, MIN_EMIN, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 18
#: A sign, then digits with at most one point.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def digit_parts(number: Column) -> Column:
    """Parts of a number's text: ``place`` (0 for the last 18 digits before the point) and ``value``."""
    sign = F.when(F.startswith(number, F.lit("-")), F.lit(-1)).otherwise(F.lit(1))
    whole = F.regexp_replace(F.substring_index(number, ".", 1), r"^[+-]?0*", "")
    fraction = F.regexp_replace(F.regexp_extract(number, r"\.([0-9]*)$", 1), "0+$", "")
    places = F.ceil(F.length(whole) / DIGITS).cast("int")
    below = F.ceil(F.length(fraction) / DIGITS).cast("int")
    digits = F.concat(F.lpad(whole, places * DIGITS, F.lit("0")), F.rpad(fraction, below * DIGITS, F.lit("0")))

    def part(place: Column) -> Column:
        text = F.substring(digits, (places - 1 - place) * DIGITS + 1, F.lit(DIGITS))
        return F.struct(place.alias("place"), (text.cast("decimal(18,0)") * sign).alias("value"))

    # A zero has no digits left.
    return F.when(places + below > 0, F.transform(F.sequence(-below, places - 1), part)).otherwise(
        F.array(F.struct(F.lit(0).alias("place"), F.lit(0).cast("decimal(29,0)").alias("value"))))


def joined_parts(totals: str) -> Column:
    """The number that totals by place make up, without an exponent or needless zeros."""
    @F.arrow_udf("string")
    def joined(column: pa.Array) -> pa.Array:
        found = []
        for parts in column.to_pylist():
            if not parts:
                found.append(None)
                continue
            places = [p["place"] for p in parts] + [0]
            with localcontext(prec=(max(places) - min(places) + 4) * DIGITS, Emax=MAX_EMAX, Emin=MIN_EMIN):
                total = sum((p["value"].scaleb(p["place"] * DIGITS) for p in parts), Decimal(0))
                text = format(total, "f")
            text = text.rstrip("0").rstrip(".") if "." in text else text
            found.append("0" if text == "-0" else text)
        return pa.array(found, pa.string())

    return joined(totals)


def exact_totals(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """Per group of ``keys``: ``rows``, the ``numbers`` among its texts, and their exact ``total``."""
    valid = F.when(F.rlike(F.col(number), F.lit(NUMBER)), F.col(number))
    parts = F.coalesce(digit_parts(valid), F.array().cast("array<struct<place:int,value:decimal(29,0)>>"))
    cut = rows.select(*keys, valid.isNotNull().alias("counts"), F.posexplode_outer(
        F.when(valid.isNotNull(), parts)).alias("at", "part"))
    first = F.coalesce("at", F.lit(0)) == 0
    by_place = cut.groupBy(*keys, "part.place").agg(
        F.count_if(first).alias("rows"), F.count_if(first & F.col("counts")).alias("numbers"),
        F.sum("part.value").alias("value"))
    total = F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "value")))
    return by_place.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("numbers").alias("numbers"),
                                       total.alias("_parts")).withColumn(
        "total", joined_parts("_parts")).drop("_parts")
