"""Heavy hitters: keys holding at least a given share of all rows.

Counts are combined before the shuffle, so a key with a third of all rows sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(df: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """Keys with at least ``threshold`` of the rows of ``df``, with their exact share."""
    total = df.count()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return (counted.where(F.col("c") >= F.lit(threshold * total))
            .select(*keys, (F.col("c") / F.lit(float(total or 1))).alias("share")))
