"""Masking policies for sensitive columns, applied by the policy named in a declaration.

Masks fail closed: an unknown policy name raises instead of passing the value through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.spec import SYSTEM_COLUMNS

STATIC_MASK = "*" * 8  # the fixed text of the static mask: eight asterisks


def full_mask(c: Column, dtype: T.DataType | None = None) -> Column:
    """One ``*`` per character (code point); empty stays empty, NULL stays NULL."""
    text = c.cast("string")
    return F.repeat(F.lit("*"), F.length(text))


def static_mask(c: Column, dtype: T.DataType | None = None) -> Column:
    """Eight asterisks for any non-NULL value, the empty string included; NULL stays NULL."""
    return F.when(c.isNotNull(), F.lit(STATIC_MASK))


def null_mask(c: Column, dtype: T.DataType | None = None) -> Column:
    """Always NULL, in the declared type."""
    return F.lit(None).cast(dtype or T.StringType())


POLICIES: dict[str, Callable[[Column, T.DataType | None], Column]] = {
    "full_mask": full_mask,
    "static_mask": static_mask,
    "null_mask": null_mask,
}


def apply_masking(df: DataFrame, policies: dict[str, str | None],
                  registry: dict[str, Callable] | None = None) -> DataFrame:
    """Mask each column of ``df`` by the policy named for it.

    ``policies`` maps every declared column to its policy name, or to None to pass it through.
    Besides them only system columns pass. Raises on any other column and on an unknown policy.
    """
    registry = registry or POLICIES
    unknown = {p for p in policies.values() if p is not None and p not in registry}
    if unknown:
        raise ValueError(f"unknown masking policy: {', '.join(sorted(unknown))}")
    undeclared = [c for c in df.columns if c not in policies and c not in SYSTEM_COLUMNS]
    if undeclared:
        raise ValueError(f"undeclared columns: {', '.join(undeclared)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        policy = policies.get(name)
        if policy is None:
            out.append(F.col(name))
        else:
            out.append(registry[policy](F.col(name), types[name]).alias(name))
    return df.select(*out)
