"""Grouped subtotals: rollup, cube or explicit grouping sets, rolled-up keys shown as NULL.

``level`` counts the keys rolled up in a row, which tells a rolled-up NULL from a NULL in the
data. Aggregation is partial on the map side, so hot groups are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subtotals(df: DataFrame, keys: list[str], aggs: list[Column], mode: str = "rollup",
              sets: list[list[str]] | None = None) -> DataFrame:
    """Aggregates per group and per rolled-up group, with a ``level`` column.

    ``mode`` is ``rollup`` (each prefix of ``keys``), ``cube`` (every subset) or ``sets`` (the
    given grouping sets).
    """
    if mode == "rollup":
        grouped = df.rollup(*keys)
    elif mode == "cube":
        grouped = df.cube(*keys)
    elif mode == "sets":
        if not sets:
            raise ValueError("grouping sets mode needs sets")
        grouped = df.groupingSets([[F.col(k) for k in s] for s in sets], *keys)
    else:
        raise ValueError(f"unknown subtotal mode {mode!r}")
    out = grouped.agg(*aggs, F.grouping_id().alias("_gid"))
    names = [c for c in out.columns if c != "_gid"]
    return out.select(*keys, F.bit_count("_gid").cast("int").alias("level"),
                      *[c for c in names if c not in keys])
