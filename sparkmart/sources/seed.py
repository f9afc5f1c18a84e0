"""Seed files: small delimited files loaded as typed tables, with bad lines quarantined.

Lines are parsed independently, so a seed of any size is parsed in parallel; only the header
line, which names the columns, is read to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def split_outside_quotes(line: Column, sep: str) -> Column:
    """Fields of a delimited line; separators inside double quotes do not split."""
    pattern = f'{_regex_escape(sep)}(?=(?:[^"]*"[^"]*")*[^"]*$)'
    return F.split(line, pattern, -1)


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def unquote(field: Column) -> Column:
    """A field with enclosing double quotes removed and doubled quotes undone; empty is NULL."""
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    value = F.when(field.rlike(r'^".*"$'), inner).otherwise(field)
    return F.when(field != "", value)


_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_value(text: Column, dtype: T.DataType) -> Column:
    """A field's typed value; numbers take '.' as the only decimal mark."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType, T.IntegerType, T.LongType,
                          T.ShortType, T.ByteType)):
        return F.when(text.rlike(_NUMBER), text.try_cast(dtype))
    return text.try_cast(dtype)


def load_seed(lines: DataFrame, column_types: dict[str, T.DataType], sep: str = ";",
              header_line: int = 1) -> tuple[DataFrame, DataFrame]:
    """Parse the lines of one seed file (``line_no``, ``line``) into ``(accepted, rejected)``.

    The header names the columns (a leading byte-order mark is removed); empty lines are
    skipped. A line with the wrong number of fields, or a value that does not parse as its
    column type, is rejected with its line number and reason.
    """
    header = lines.where(F.col("line_no") == header_line).select("line").first()
    if header is None:
        raise ValueError("seed file has no header line")
    names = header.line.lstrip(BOM).split(sep)
    names = [n.strip() for n in names]
    data = lines.where((F.col("line_no") != header_line) & (F.length(F.trim("line")) > 0))
    fields = data.select("line_no", split_outside_quotes(F.col("line"), sep).alias("f"))
    raw = [unquote(F.get(F.col("f"), i)).alias(n) for i, n in enumerate(names)]
    parsed = fields.select("line_no", F.size("f").alias("_n"), *raw)
    types = {n: column_types.get(n, T.StringType()) for n in names}
    typed = [parse_value(F.col(n), types[n]).alias(n) for n in names]
    bad_value = [F.when(F.col(n).isNotNull() & parse_value(F.col(n), types[n]).isNull(),
                        F.lit(f"{n} is not a {types[n].simpleString()}"))
                 for n in names]
    reason = F.when(F.col("_n") != len(names),
                    F.concat(F.lit(f"expected {len(names)} fields, found "), F.col("_n").cast("string")))
    reason = F.coalesce(reason, *bad_value) if bad_value else reason
    checked = parsed.select("line_no", *typed, reason.alias("_reason"))
    accepted = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = checked.where(F.col("_reason").isNotNull()).select(
        "line_no", F.col("_reason").alias("reason"))
    return accepted, rejected
