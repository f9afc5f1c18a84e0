"""Checks: contracts against declarations, data tests returning failing rows, source freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.spec import Declaration, types_match


class ContractViolation(ValueError):
    """A write refused because the data breaks its declared contract."""


def contract_report(df: DataFrame, decl: Declaration) -> list[tuple]:
    """Per declared column: (column, present, type_ok, null_violations).

    Null violations of all not-nullable columns are counted in a single aggregation.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    checked = [c for c in decl.columns if c.name in types and not c.nullable]
    counts = {}
    if checked:
        row = df.agg(*[F.count_if(F.col(c.name).isNull()).alias(c.name) for c in checked]).first()
        counts = row.asDict()
    out = []
    for c in decl.columns:
        present = c.name in types
        type_ok = present and types_match(c.data_type, types[c.name])
        out.append((c.name, present, type_ok, int(counts.get(c.name, 0) or 0)))
    return out


def enforce_contract(df: DataFrame, decl: Declaration) -> DataFrame:
    """Return ``df`` unchanged if it meets its declaration; raise otherwise."""
    bad = [r for r in contract_report(df, decl) if not r[1] or not r[2] or r[3] > 0]
    if bad:
        details = ", ".join(f"{name} (present={p}, type_ok={t}, nulls={n})" for name, p, t, n in bad)
        raise ContractViolation(f"contract of {decl.table} violated: {details}")
    return df


def not_null(df: DataFrame, column: str, key: str) -> DataFrame:
    return df.where(F.col(column).isNull()).select(F.col(key).alias("row_key"),
                                                   F.lit(None).cast("string").alias("value"))


def unique(df: DataFrame, column: str, key: str) -> DataFrame:
    """Every row whose value occurs in more than one row."""
    dupes = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (df.join(dupes.select(column), column, "left_semi")
            .select(F.col(key).alias("row_key"), F.col(column).cast("string").alias("value")))


def accepted_values(df: DataFrame, column: str, values: list[str], key: str) -> DataFrame:
    ok = F.coalesce(F.col(column).isin(*values), F.lit(False))
    return df.where(~ok).select(F.col(key).alias("row_key"),
                                F.col(column).cast("string").alias("value"))


def relationship(df: DataFrame, column: str, parent: DataFrame, parent_column: str,
                 key: str) -> DataFrame:
    """Rows with a non-NULL reference that the parent table lacks."""
    refs = df.where(F.col(column).isNotNull())
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    return (refs.join(parents, column, "left_anti")
            .select(F.col(key).alias("row_key"), F.col(column).cast("string").alias("value")))


def predicate(df: DataFrame, failing: Column, column: str, key: str) -> DataFrame:
    """Rows for which the custom predicate is true (NULL passes)."""
    return df.where(F.coalesce(failing, F.lit(False))).select(
        F.col(key).alias("row_key"), F.col(column).cast("string").alias("value"))


def freshness_status(age_seconds: Column, warn_after: int, error_after: int) -> Column:
    return (F.when(age_seconds.isNull(), "error").when(age_seconds > error_after, "error")
            .when(age_seconds > warn_after, "warn").otherwise("pass"))
