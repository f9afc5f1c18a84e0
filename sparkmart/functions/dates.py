"""Date keys and UTC calendar buckets.

Buckets of ``timestamp`` instants are computed from epoch microseconds, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000


def date_id(c: Column | str, short: bool = False) -> Column:
    """Integer date key: ``yyyyMMdd``, or ``yyMMdd`` in the short dialect (2005-03-04 -> 50304).

    NULL stays NULL, and the time of day never matters.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyMMdd" if short else "yyyyMMdd").cast("int")


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a ``timestamp`` instant."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_US)).cast("int"))


def _truncate(c: Column | str, unit_us: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(unit_us)) * F.lit(unit_us))


def utc_hour(c: Column | str) -> Column:
    """A ``timestamp`` instant truncated to its UTC hour."""
    return _truncate(c, _HOUR_US)


def utc_minute(c: Column | str) -> Column:
    """A ``timestamp`` instant truncated to its UTC minute."""
    return _truncate(c, _MINUTE_US)
