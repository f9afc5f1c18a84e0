"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, documents with benchmark
passages go, secrets are blanked out of the texts, and what is left is packed. Each stage reads what
the stage before it wrote, so a run that breaks off can go on from the last folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from sparkmart.session import run_folder
from sparkmart.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the table ``labels``, doesn't find toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model) < toxicity.TOXIC)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % equal five-word sequences, the one with the smallest id.

    Rows that share an id stay or go together. Empty texts and rows without an id stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs, words=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``, edited ones included.

    Items of a few common words cost no document: passages under 32 characters don't count.
    """
    for block in decontamination.passage_blocks(read_table(spark, sf_dir, "benchmark"), short=False):
        docs = docs.where(F.size(decontamination.leaked_items(block)) == 0)
    return docs


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each secret in a text replaced by a mark; lengths follow."""
    found = "_".join(["secrets", *docs.columns])
    spans = docs.withColumn(found, secret_scan.secret_spans(secret_scan.fit(docs)))
    clean = spans.withColumn("text", secret_scan.redacted("text", found))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(found) > 0, F.length("text").cast("long"))
                                 .otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1024, piece by piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed(packing.token_pieces(docs, vocabulary), packing.shard_count(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
