"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, run_folder
from ..sources.tables import read_table
from . import (decontamination, fingerprints, language_model, licenses, near_duplicates, packing, phrases,
               quality_model, quality_rules, secret_scan, spelling, toxicity, warc)
from .words import held_out


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside a held-out fifth."""
    documents = read_table(spark, base_dir, "documents")
    unseen = held_out("doc_id", 5, 0)
    model = toxicity.fit(documents, read_table(spark, base_dir, "labels"), ~unseen)
    scored = documents.select("doc_id", unseen.alias("held_out"),
                              toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside a held-out quarter."""
    documents = read_table(spark, base_dir, "documents")
    unseen = held_out("doc_id", 4, 2)
    model = quality_model.fit(documents, read_table(spark, base_dir, "labels"), ~unseen)
    scored = documents.select("doc_id", unseen.alias("held_out"),
                              quality_model.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.GOOD).cast("int"))


def rule_checked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document, and whether fixed and risk-controlled quality rules keep it.

    The fixed rules reject texts of under 20 words, and texts with over 30 % repeated words.
    """
    labels = (read_table(spark, base_dir, "labels")
              .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("long").alias("good"))
              .dropDuplicates(["doc_id"]))
    # Stored, so that no text is measured twice, and labels are joined to counts and not to texts.
    measured = checkpointed(quality_rules.measured(read_table(spark, base_dir, "documents")))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    cutoffs = quality_rules.certified_cutoffs(measured.where(~base_failed).join(labels, "doc_id"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), quality_rules.failed_rules(cutoffs).alias("failed_rules")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("failed_rules") == ""))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and where each of them lies."""
    documents = read_table(spark, base_dir, "documents")
    found = documents.select("doc_id", secret_scan.secret_spans(
        secret_scan.fit(documents)).alias("found"))

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in training sequences; the ids themselves as a checksum."""
    documents = read_table(spark, base_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(documents, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.packed(pieces, packing.shard_count(documents))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the fewest edits of any passage."""
    documents = read_table(spark, base_dir, "documents")
    found = [documents.select("doc_id", F.explode(decontamination.leaked_items(block)).alias("leak"))
             for block in decontamination.passage_blocks(read_table(spark, base_dir, "benchmark"))]
    return reduce(DataFrame.unionAll, found).select("doc_id", "leak.*")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    folder = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "page:(-?[0-9]+)", 1).try_cast("long")

    return warc.read_archives(spark, folder).where(F.col("kind") != "gap").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are at least 85 % the same."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"), 4, 85)


def language_scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under models of those outside a held-out seventh."""
    return language_model.language_scores(read_table(spark, base_dir, "documents"),
                                          ~held_out("doc_id", 7, 2))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document mentions: plain phrases, and all labels of the rules."""
    found = licenses.license_matches(read_table(spark, base_dir, "documents"))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(
            matches, lambda m: m["label"]))), ",")

    def word_at(place: Column) -> Column:
        return F.when(F.size("phrases") > 0, licenses.word_count(F.substring("lower", F.lit(1), place)))

    places = F.transform("phrases", lambda m: m["start"])
    sure = F.create_map(*[F.lit(x) for pair in licenses.CERTAINTY.items() for x in pair])
    every = F.concat("phrases", "matches")
    return found.select(
        "doc_id", licenses.word_count(F.col("lower")).alias("n_words"),
        F.size("phrases").cast("long").alias("n_base"),
        word_at(F.array_min(places)).alias("first_word"),
        word_at(F.array_max(places)).alias("last_word"), labels(F.col("phrases")).alias("base_labels"),
        labels(every).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda m: sure[m["priority"]])), F.lit(0.0))
        .alias("score"))


def fingerprinted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document, and of the same text with its last third replaced.

    The new end is the start of the next document, by descending id, so the job shows how likeness
    falls with an edit, and what unrelated texts have. A document without an id has no next one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id", text.alias("text"), fingerprints.fingerprint("text").alias("print"))
    size, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    start = F.coalesce(F.substring(F.col("next.text"), F.lit(1), third), F.lit(""))
    pairs = fingerprints.with_next(documents, "doc_id").withColumn(
        "edited", F.concat(F.substring(F.col("text"), F.lit(1), size - third), start)).withColumn(
        "edited_print", fingerprints.fingerprint("edited"))

    def shown(column: str) -> Column:
        return F.lower(F.hex(column))

    return pairs.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        shown("print").alias("fingerprint"), shown("edited_print").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next.print")).alias("near_next"))


def spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of all documents with their variants one edit away and the common form behind them."""
    return spelling.spelling_variants(spelling.word_counts(read_table(spark, base_dir, "documents")))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two and three words of each language."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))
