"""Whole-row identity: tables without a key, whose changes find their row by its full contents.

The replica is a multiset: each insert or update adds one copy of its new row and each update or
delete removes one copy of its old row, so the state is a count per distinct row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.operators.changes import image_fields, is_json_object


def row_counts(records: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Copies added minus copies removed per distinct row (NULL equal to NULL), as ``n``.

    Redeliveries must be removed before counting; a negative ``n`` is a removal of a row the
    replica never received.
    """
    names = [f.name for f in fields]
    added = (records.where(F.col("op").isin("I", "U") & is_json_object(F.col("after")))
             .select(*image_fields(F.col("after"), fields), F.lit(1).alias("d")))
    removed = (records.where(F.col("op").isin("U", "D") & is_json_object(F.col("before")))
               .select(*image_fields(F.col("before"), fields), F.lit(-1).alias("d")))
    return (added.unionByName(removed).groupBy(*names)
            .agg(F.sum("d").cast("bigint").alias("n")))


def as_rows(counted: DataFrame, count_col: str = "n") -> DataFrame:
    """The multiset as rows again: each distinct row repeated ``n`` times (``n`` > 0)."""
    cols = [c for c in counted.columns if c != count_col]
    return (counted.where(F.col(count_col) > 0)
            .select(*cols, F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))).alias("_copy"))
            .drop("_copy"))


# How a change finds its row, by replica identity: the key for default and index, the whole old
# row for full, and no way at all for nothing (only inserts can be applied).
IDENTITY_MODES = ("default", "index", "full", "nothing")


def applicable(records: DataFrame, mode: str) -> DataFrame:
    """Records a replica with the given identity can apply; ``nothing`` keeps inserts only."""
    if mode not in IDENTITY_MODES:
        raise ValueError(f"unknown replica identity {mode!r}")
    return records.where(F.col("op") == "I") if mode == "nothing" else records


def unapplicable(records: DataFrame, mode: str) -> DataFrame:
    """Records the identity cannot apply, for the quarantine: updates and deletes under nothing."""
    if mode not in IDENTITY_MODES:
        raise ValueError(f"unknown replica identity {mode!r}")
    if mode != "nothing":
        return records.limit(0)
    return records.where(F.col("op") != "I")
