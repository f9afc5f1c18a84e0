"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import utf8

#: Longer texts (in bytes) are scored whole like all others, but no classifier is fitted on them.
LONGEST_FITTED = 200_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: dict[int, int],
                    usable: Column | None = None, also: Column | None = None
                    ) -> tuple[list, list, list]:
    """Texts of ``documents``, their 0/1 ``label`` and ``also``; about ``most[value]`` of each value.

    Only labels for which ``usable`` (a condition on ``doc_id``), if given, holds are read. A hash of
    the id chooses, so the sample stays the same from run to run. Its size is bounded by ``most``,
    so its ids are broadcast and no document is shuffled.
    """
    usable = F.lit(True) if usable is None else usable
    also = F.lit(None) if also is None else also
    known = labels.where(usable & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(*most))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, rows in most.items():
        share = F.when(F.col("label") == value, rows / max(counts.get(value, 0), 1)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = (documents.select("doc_id", utf8("text").alias("text"), also.alias("also"))
            .where(F.length("text") <= LONGEST_FITTED)
            .join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [bytes(r["text"]) for r in rows], [r["label"] for r in rows], [r["also"] for r in rows]
