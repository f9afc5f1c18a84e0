"""Comparing query results as multisets of rows, whatever engine produced them."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows_of(cursor, columns: list[str]) -> list[tuple]:
    """Rows of a DuckDB result, in the given column order."""
    names = [d[0] for d in cursor.description]
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(rec[i]) for i in idx) for rec in cursor.fetchall()]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                                  for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str = "") -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        if not (len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e))):
            raise AssertionError(f"{context}: row {i} differs:\n  got      {a}\n  expected {e}")
