"""Typing and normalising of raw source values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def amount_decimal(c: Column | str, dtype: T.DecimalType = MONEY) -> Column:
    """Exported numeric text as a decimal, rounded half up to the type's scale.

    Surrounding white space is removed. NULL, empty text, text that is not a number and values
    that do not fit the type become NULL.
    """
    return trimmed(c).try_cast(dtype)


def code_upper(c: Column | str) -> Column:
    """A code trimmed and upper-cased; empty text becomes NULL."""
    v = F.upper(trimmed(c))
    return F.when(v != "", v)


def word_lower(c: Column | str) -> Column:
    """A word trimmed and lower-cased, for case-insensitive comparisons."""
    return F.lower(trimmed(c))
