"""Phrases whose words occur together more often than apart, from counts of a whole corpus.

Texts are cut by prefix-free parsing: a pair of words whose hash is divisible by ``CHUNK`` ends one
chunk and begins the next, so the same passage gives the same chunks wherever it stands. Equal chunks
are gathered into a dictionary with their frequencies, and phrases are counted inside the distinct
chunks, times those frequencies. Neighbouring chunks overlap by the pair that divides them; a phrase
counts for the chunk in which it begins before that pair, so once.

Phrases of three words are counted only where both of their pairs are frequent enough. A table of
bits of fixed size tells tasks so; it may let others pass, which the exact counts then sort out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed, run_folder
from .words import slices, utf8

#: Words in a chunk, on average.
CHUNK = 16
#: Characters that no phrase crosses; inside a chunk a full stop stands for all of them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
STOP = b"."
#: Bytes of chunks in which a task counts phrases at once.
COUNTED = 2 << 20
#: Phrases in a batch that a task gives back.
GIVEN = 50_000
#: Groups in which the best phrases of a language are sought before they are ranked together.
GROUPS = 64
#: Bits that tell which pairs are frequent: 16 MB.
BITS = 1 << 27


def chunks_of(text: bytes) -> list[bytes]:
    """A text's chunks: words and stops, joined by blanks. The last two of each only belong to it as
    the beginning of what follows; two stops end a text."""
    words = text.lower().translate(bytes.maketrans(BREAKS, STOP * len(BREAKS))).replace(STOP, b" . ").split()
    if not words:
        return []
    words += [STOP, STOP]
    codes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    cuts = np.flatnonzero((codes[:-1] * 3 + codes[1:]) % CHUNK == 0).tolist()
    cuts = [0, *(c for c in cuts if 0 < c < len(words) - 2), len(words) - 2]
    return [b" ".join(words[a:b + 2]) for a, b in zip(cuts, cuts[1:])]


def chunk_dictionary(documents: DataFrame) -> DataFrame:
    """Distinct chunks of each language with their frequency: ``lang``, ``times``, ``chunk``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            found = [chunks_of(text) for text in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([c for f in found for c in f], pa.string())],
                ["lang", "chunk"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return (documents.select(lang.alias("lang"), utf8("text")).mapInArrow(parse, "lang string, chunk string")
            .groupBy("lang", "chunk").agg(F.count("*").alias("times")).select("lang", "times", "chunk"))


def phrase_counts(dictionary: DataFrame, sizes: tuple[int, ...], frequent: bytes | None = None) -> DataFrame:
    """How often each phrase of so many words occurs: ``lang``, ``phrase``, ``f``.

    With ``frequent``, a table of bits, only phrases of which it has all pairs are counted. The empty
    phrase has the count of all single words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.column("chunk").nbytes for b in waiting) >= COUNTED:
                yield from counted(pa.concat_batches(waiting), sizes, frequent)
                waiting = []
        if waiting:
            yield from counted(pa.concat_batches(waiting), sizes, frequent)

    return dictionary.mapInArrow(count, "lang string, phrase string, f long").groupBy(
        "lang", "phrase").agg(F.sum("f").alias("f"))


def counted(chunks: pa.RecordBatch, sizes: tuple[int, ...], frequent: bytes | None
            ) -> Iterator[pa.RecordBatch]:
    """Counts of phrases in some chunks; words are told apart by numbers until the end."""
    split = pc.split_pattern(chunks.column("chunk"), " ")
    coded, langs = split.flatten().dictionary_encode(), chunks.column("lang").dictionary_encode()
    names, words, ends = coded.dictionary, coded.indices.to_numpy(), split.offsets.to_numpy()
    ends = ends - ends[0]
    lengths = np.diff(ends)
    chunk = np.repeat(np.arange(len(lengths)), lengths)
    stop = names.index(STOP.decode()).as_py()
    # The last two words of a chunk begin no phrase of its own.
    starts = np.flatnonzero((np.arange(len(words)) < ends[1:][chunk] - 2) & (words != stop))
    if frequent is not None:
        bits = np.frombuffer(frequent, np.uint8)
        codes = [np.array([zlib.crc32(x.encode()) for x in texts.to_pylist()], np.int64)
                 for texts in (langs.dictionary, names)]
        first = codes[0][langs.indices.to_numpy()[chunk]]
    for size in range(1, max(sizes) + 1):
        if size > 1:
            starts = starts[words[starts + size - 1] != stop]
            if frequent is not None:
                place = pair_place(first[starts], *(codes[1][words[starts + size - i]] for i in (2, 1)))
                starts = starts[bits[place >> 3] >> (place & 7) & 1 > 0]
        if size not in sizes:
            continue
        keys = [f"word{i}" for i in range(size)]
        rows = pa.table({"lang": langs.indices.take(pa.array(chunk[starts])),
                         **{key: words[starts + i] for i, key in enumerate(keys)},
                         "f": chunks.column("times").take(pa.array(chunk[starts]))})
        found = rows.group_by(["lang", *keys], use_threads=False).aggregate([("f", "sum")])
        found = found.combine_chunks().to_batches()
        for rows in found:
            for at in range(0, rows.num_rows, GIVEN):
                some = rows.slice(at, GIVEN)
                phrases = pc.binary_join_element_wise(*(names.take(some.column(k)) for k in keys), " ")
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(some.column("lang")), phrases,
                                                  some.column("f_sum")], ["lang", "phrase", "f"])
            if size == 1:
                total = rows.select(["lang", "f_sum"])
                total = pa.table(total).group_by("lang").aggregate([("f_sum", "sum")]).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(total["lang"].chunk(0)), pa.array([""] * len(total), pa.string()),
                     total["f_sum_sum"].chunk(0)], ["lang", "phrase", "f"])


def pair_place(lang, first, second):
    """Bit of a pair in the table, from the CRC-32 of its language and its words."""
    return (lang * 3 + first * 5 + second * 7) % BITS


def pair_bits(pairs: DataFrame) -> bytes:
    """A table of ``BITS`` bits with those of all ``pairs`` set."""
    place = pair_place(*(F.crc32(c.cast("binary")) for c in (
        F.col("lang"), F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1))))
    rows = pairs.select(place.alias("place")).groupBy(F.expr("place div 32768").alias("block")).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")).collect()
    table = bytearray(BITS // 8)
    for row in rows:
        table[row["block"] * 4096:(row["block"] + 1) * 4096] = row["bits"]
    return bytes(table)


def collocations(documents: DataFrame, least: int = 10, most: int = 2_000) -> DataFrame:
    """The ``most`` closest phrases of two and three words of each language (null: ``und``).

    Columns: ``lang``, ``rank``, ``phrase``, its count ``a`` (``least`` or more), the counts ``l`` and
    ``r`` of its parts, all words ``n`` of the language, and ``score``: 1,000,000 a² / (l r), rounded
    down, for the cut with the lowest score. A pair is left out if a frequent phrase of three words
    holds it in half or more of its places. Texts without words add nothing.
    """
    folder = run_folder(documents.sparkSession, "chunks")
    chunk_dictionary(documents).write.option("compression", "zstd").parquet(folder)
    dictionary = documents.sparkSession.read.parquet(folder)
    short = checkpointed(phrase_counts(dictionary, (1, 2)).where(
        (F.col("f") >= least) | (F.col("phrase") == "")))
    pairs = short.where("instr(phrase, ' ') > 0")
    long = checkpointed(phrase_counts(dictionary, (3,), pair_bits(pairs)).where(F.col("f") >= least))
    # Both pairs of a phrase of three words, with the highest count of a phrase around each.
    within = long.select("lang", "f", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    around = within.groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = pairs.join(around, ["lang", "phrase"], "left").where(
        (100 * F.coalesce("around", F.lit(0)) < 50 * F.col("f"))).select("lang", "phrase", "f").union(long)
    cuts = kept.withColumnRenamed("f", "a").withColumn("k", F.explode(F.sequence(
        F.lit(1), F.size(F.split("phrase", " ")) - 1)))
    parts = short.withColumn("f", F.col("f").cast("decimal(19,0)"))
    scored = (cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
              .withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
              .join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("1000000BD * (cast(a as decimal(15,0)) * a) div (l * r)")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))).orderBy(*order)
    lowest = lowest.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    best = Window.partitionBy("lang").orderBy(*order)
    totals = short.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(
        totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                               F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"),
                               "n", F.col("cut.score").alias("score"))
