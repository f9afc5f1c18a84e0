"""Resolving versioned replica rows: history, latest version, current state and merges.

A key's rows are ordered by version, then delete flag, then arrival time, all descending; rows
equal in all three are redeliveries. The remaining columns break such ties so that results are
the same on every run. Windows group NULL keys together, and key joins compare null-safely, so a
NULL key behaves as one key throughout.

Top-1 per key is a ``row_number`` filter, which Spark plans as a partial group limit before the
shuffle: a hot key sends at most one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.spec import DELETED, SYNCED_AT, VERSION

_RN = "__rn"


def resolution_order(df: DataFrame, keys: list[str], primary: list[str] | None = None) -> list[Column]:
    primary = primary if primary is not None else [VERSION, DELETED, SYNCED_AT]
    rest = [c for c in df.columns if c not in keys and c not in primary]
    return [F.col(c).desc_nulls_last() for c in primary] + [F.col(c).asc_nulls_first() for c in rest]


def top_per_key(df: DataFrame, keys: list[str], primary: list[str] | None = None) -> DataFrame:
    """The first row per key in resolution order."""
    w = Window.partitionBy(*keys).orderBy(*resolution_order(df, keys, primary))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Highest version per key, tombstones included."""
    return top_per_key(log, keys)


def current(log: DataFrame, keys: list[str]) -> DataFrame:
    """Live state: the latest row per key, then tombstones dropped (a later insert revives a key)."""
    return latest(log, keys).where(F.col(DELETED) == 0)


def history(log: DataFrame, keys: list[str]) -> DataFrame:
    """Every version of every key: one row per (key, version), redeliveries collapsed."""
    return top_per_key(log, keys + [VERSION], primary=[DELETED, SYNCED_AT])


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def apply_batch(state: DataFrame, batch: DataFrame, keys: list[str],
                primary: list[str] | None = None) -> DataFrame:
    """Fold a batch of replica rows into stored state (latest row per key, tombstones kept).

    Only the state rows of keys the batch touches take part in the resolution; the others pass
    through unchanged. Adaptive execution broadcasts the batch's keys where they are few. Applying
    the same batch again yields the same state.
    """
    batch = batch.select(*state.columns)
    touched = batch.select(*keys).distinct()
    untouched = state.join(touched, null_safe_on(state, touched, keys), "left_anti")
    hit = state.join(touched, null_safe_on(state, touched, keys), "left_semi")
    return top_per_key(hit.unionByName(batch), keys, primary).unionByName(untouched)


BUCKET = "_bucket"


def key_bucket(keys: list[str], buckets: int):
    """Hash bucket of a key, for storing state so that a batch rewrites only its buckets."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def fold_into_store(store, name: str, batch: DataFrame, keys: list[str], buckets: int,
                    primary: list[str] | None = None) -> DataFrame:
    """Fold a batch into state stored in ``store`` bucketed by key hash; returns the state.

    Only the buckets the batch touches are read (partition pruning) and rewritten; each is
    written to a new folder and then repointed. The touched bucket numbers, at most ``buckets``
    of them, are read to the driver.
    """
    batch = batch.withColumn(BUCKET, key_bucket(keys, buckets))
    touched = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
    if not touched:
        return store.read(name)
    state = store.read(name)
    hit = state.where(F.col(BUCKET).isin(*touched))
    merged = top_per_key(hit.unionByName(batch.select(*state.columns)), keys + [BUCKET], primary)
    # Together by bucket, so that the number of files follows the buckets and not the tasks.
    return store.replace_partitions(name, merged.repartition(len(touched), BUCKET), BUCKET, touched)
