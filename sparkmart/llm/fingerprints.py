"""Short fingerprints of texts, whose likeness estimates how much of their wording two texts share.

One-permutation min-hashing: every sequence of five words is hashed once, and the hashes are dealt
into bins, each of which keeps its smallest. An empty bin borrows from a filled one that it picks by
an order of its own (optimal densification). Of each bin only the low-order bits are stored; the
share of bins that agree by chance is taken off again when fingerprints are compared.

Equal texts have equal fingerprints. Empty, blank and null texts have the empty fingerprint, which
is like itself and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import utf8

#: Words in a sequence.
WORDS = 5
#: Bins, and bits stored of each: 128 bytes a text. Estimates are off by about 0.03.
BINS, BITS = 256, 4
#: Bytes of a text that are hashed at once, at least; longer ones are cut at white space.
SEGMENT, SPACE = 1 << 18, re.compile(rb"[\t-\r ]")
#: Multiplier of hashes.
FACTOR = 0x9E3779B97F4A7C15
#: Documents in a slice of their order, at most about.
SLICE = 20_000


class Fingerprints:
    """Makes fingerprints of UTF-8 texts; words are runs without white space, in either case."""

    def __init__(self):
        rng = np.random.default_rng(17)
        #: A number for each byte: none for white space, and the same for both cases of A-Z.
        self.values = rng.integers(1, 2 ** 64, 256, np.uint64)
        self.values[[9, 10, 11, 12, 13, 32]] = 0
        self.values[65:91] = self.values[97:123]
        self.powers = self.inverses = np.zeros(0, np.uint64)
        #: For each bin, all others in the order in which it asks them for what it lacks.
        self.orders = np.array([rng.permutation(np.delete(np.arange(BINS), i)) for i in range(BINS)]).T

    def words(self, text: bytes) -> np.ndarray:
        """A hash of each word of a text: a polynomial of its bytes."""
        values = self.values[np.frombuffer(text, np.uint8)]
        if len(values) > len(self.powers):
            self.powers, self.inverses = (np.cumprod(np.full(len(values) + SEGMENT, x, np.uint64))
                                          for x in (FACTOR, pow(FACTOR, -1, 2 ** 64)))
        edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        sums = np.append(np.uint64(0), np.cumsum(values * self.powers[:len(values)]))
        starts, ends = edges[::2], edges[1::2]
        return (sums[ends] - sums[starts]) * self.inverses[starts]

    def sequences(self, text: bytes) -> np.ndarray:
        """Sorted hashes of all sequences of words; a shorter text is one, an empty text has none."""
        found, at = [], 0
        while at < len(text):
            space = SPACE.search(text, at + SEGMENT)
            end = space.end() if space else len(text)
            found.append(self.words(text[at:end]))
            at = end
        words = np.concatenate(found) if found else np.zeros(0, np.uint64)
        if not len(words):
            return words
        count = max(1, len(words) - WORDS + 1)
        mixed = np.full(count, min(len(words), WORDS), np.uint64)
        for i in range(min(WORDS, len(words))):
            mixed = (mixed ^ words[i:i + count]) * np.uint64(FACTOR)
            mixed ^= mixed >> np.uint64(31)
        return np.sort(mixed)

    def of(self, text: bytes) -> bytes:
        sequences = self.sequences(text)
        if not len(sequences):
            return b""
        # The highest bits choose the bin, so the first hash of each bin is its smallest.
        edges = np.arange(BINS, dtype=np.uint64) << np.uint64(65 - BINS.bit_length())
        first = np.searchsorted(sequences, edges)
        filled = np.append(first[1:], len(sequences)) > first
        empty = np.flatnonzero(~filled)
        for order in self.orders:
            if not len(empty):
                break
            lender = order[empty]
            found = filled[lender]
            first[empty[found]] = first[lender[found]]
            empty = empty[~found]
        low = (sequences[first] & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        return (low[::2] << BITS | low[1::2]).tobytes()


def fingerprint(column: str) -> Column:
    """Fingerprint of a column's whole texts, as bytes."""
    @F.arrow_udf("binary")
    def made(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prints = Fingerprints()
        for texts in batches:
            yield pa.array([prints.of(text.as_py()) for text in texts], pa.binary())

    return made(utf8(column))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of the texts behind two fingerprints, 0 to 1; null for null."""
    def bins(prints: list[bytes]) -> np.ndarray:
        packed = np.frombuffer(b"".join(prints), np.uint8)
        return np.stack([packed >> BITS, packed & ((1 << BITS) - 1)], 1).reshape(len(prints), BINS)

    @F.arrow_udf("double")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = list(zip(ones.to_pylist(), others.to_pylist()))
        found = [None if a is None or b is None else float(a == b) for a, b in pairs]
        both = [i for i, (a, b) in enumerate(pairs) if a and b]
        if both:
            agree = (bins([pairs[i][0] for i in both]) == bins([pairs[i][1] for i in both])).mean(1)
            chance = 1 / (1 << BITS)
            for i, share in zip(both, ((agree - chance) / (1 - chance)).clip(0, 1).tolist()):
                found[i] = share
        return pa.array(found, pa.float64())

    return compared(one, other)


def with_next(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``next``, a struct of the row that follows by ``order``, a number, descending.

    After the last row comes the first. Of rows with equal numbers any may come first; rows without
    a number have no next one. Rows are shuffled once, in slices of the order; the last row of a
    slice also goes to the slice that needs it, so no task holds more than a batch at a time.
    """
    known = rows.where(F.col(order).isNotNull())
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(least, known.count() // SLICE)
    ends = sorted(r["end"] for r in known.select(order).repartitionByRange(wanted, order).groupBy(
        F.spark_partition_id()).agg(F.max(order).alias("end")).collect())
    last, count = np.array(ends, np.int64), max(1, len(ends))

    @F.arrow_udf("array<int>")
    def slices_of(numbers: pa.Array) -> pa.Array:
        """A row's own slice, then the one that it only ends."""
        numbers = numbers.to_numpy(zero_copy_only=False)
        own = np.searchsorted(last, numbers)
        return pa.array([[a, (a + 1) % count] if end else [a]
                         for a, end in zip(own.tolist(), (last[own] == numbers).tolist())],
                        pa.list_(pa.int32()))

    names = rows.columns
    dealt = known.select(F.struct(*names).alias("row"), F.col(order).cast("long").alias("number"),
                         F.posexplode(slices_of(F.col(order).cast("long"))).alias("copy", "slice"))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.concat_batches([held, batch]) if held is not None else batch
            held = rows.slice(rows.num_rows - 1)
            before = rows.slice(0, rows.num_rows - 1)
            yield pa.RecordBatch.from_arrays([*before.columns, rows.column("row")[1:]],
                                             ["row", "copy", "next"])

    kind = dealt.schema["row"].dataType.simpleString()
    pairs = (dealt.repartitionById(count, "slice").sortWithinPartitions("copy", F.desc("number"))
             .select("row", "copy").mapInArrow(paired, f"row {kind}, copy int, next {kind}"))
    alone = rows.where(F.col(order).isNull()).withColumn("next", F.lit(None).cast(kind))
    return pairs.where("copy = 0").select("row.*", "next").unionByName(alone)
