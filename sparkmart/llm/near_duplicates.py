"""Groups of documents whose sets of word n-grams have a high Jaccard similarity.

Texts with equal sets count once. Min-hash bands bring every text together with those it may be
linked to; two texts at the threshold miss each other in all bands with a probability of 1e-10.
Each family of texts so found is searched for links exactly, with a T-occurrence search: a text's
short inverted lists are merged and counted, its long ones only probed for what the count leaves
(DivideSkip). Families larger than a block are searched as pairs of blocks, so no task holds more
than two. Where that would copy a text more often than it has bands, the texts of each band are
searched instead, so chains of texts that are only half alike don't multiply the work. Only links
that join two groups leave a task, so a group of copies yields no more links than it has members,
while no group is ever split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .components import connected_components
from .words import WordHashes, slices, utf8

#: Min-hashes in a band.
BAND = 5
#: Probability that two texts at the threshold share no band.
MISSED = 1e-10
#: Texts and n-grams in a block of a family, at most about.
BLOCK_TEXTS, BLOCK_NGRAMS = 4_000, 3_000_000
#: Families of more blocks are searched band by band; a text has about as many bands.
MOST_BLOCKS = 40

#: Cost of a step of a binary search against one of merging; the higher, the fewer lists are probed.
PROBE_COST = 0.5


def ngram_set(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct n-grams; a shorter text is one, an empty text has none."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    codes, count = hashes.of(found), max(1, len(found) - words + 1)
    mixed = np.full(count, min(len(found), words), np.uint64)
    for i in range(min(words, len(found))):
        mixed = (mixed ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@dataclass(frozen=True)
class Bands:
    """Min-hash bands for a similarity of ``percent`` or more."""

    percent: int

    @property
    def count(self) -> int:
        return math.ceil(math.log(MISSED) / math.log(1 - min(self.percent / 100, 0.99) ** BAND))

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """One key for each band of a set that isn't empty."""
        rng = np.random.default_rng(11)
        factors = rng.integers(0, 2 ** 32, self.count * BAND, np.uint32) | np.uint32(1)
        short = (ngrams >> np.uint64(32)).astype(np.uint32)
        step = max(1, 2_000_000 // len(short))
        least = np.concatenate([(factors[i:i + step, None] * short).min(1)
                                for i in range(0, len(factors), step)])
        keys = np.arange(self.count, dtype=np.uint64)
        for column in least.reshape(self.count, BAND).T:
            keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(31)
        return keys.view(np.int64)


class Groups:
    """Disjoint sets of numbers."""

    def __init__(self, size: int):
        self.parents = list(range(size))

    def root(self, x: int) -> int:
        while self.parents[x] != x:
            self.parents[x] = x = self.parents[self.parents[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parents[max(a, b)] = min(a, b)
        return a != b


def joining_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all linked sets into groups, each as places in ``sets``.

    With two different ``sides``, only sets of different sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes, sides = np.array([len(s) for s in sets])[order], np.asarray(sides)[order]
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, grams = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    # Inverted lists: places of the sets that hold each n-gram, one list after the other.
    entries = np.sort(grams * len(sets) + owners)
    lengths = np.bincount(grams)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    posted = entries % len(sets)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    two_sided, groups, links = len(set(sides.tolist())) > 1, Groups(len(sets)), []
    for x in range(1, len(sets)):
        size = int(sizes[x])
        # Partners come before x in order of size, and are not too small.
        smallest = -(-percent * size // 100)
        first = int(np.searchsorted(sizes, smallest))
        needed = -(-percent * (size + smallest) // (100 + percent))
        lists = grams[bounds[x]:bounds[x + 1]]
        lists = lists[lengths[lists] > 1]
        if first >= x or len(lists) < needed:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        longest = int(lengths[lists[-1]])
        skipped = min(needed - 1, int(needed / (PROBE_COST * math.log2(longest) + 1)))
        short, long = lists[:len(lists) - skipped], lists[len(lists) - skipped:]
        spans = lengths[short]
        places = np.arange(spans.sum()) + np.repeat(starts[short] - np.cumsum(spans) + spans, spans)
        counts = np.bincount(posted[places], minlength=x)[first:x]
        found = np.nonzero(counts >= needed - skipped)[0]
        found = found[np.argsort(-counts[found], kind="stable")] + first
        if two_sided:
            found = found[sides[found] != sides[x]]
        while len(found):
            some, found = found[:32], found[32:]
            keys = long[None, :] * len(sets) + some[:, None]
            at = np.minimum(np.searchsorted(entries, keys), len(entries) - 1)
            shared = counts[some - first] + (entries[at] == keys).sum(1)
            linked = some[100 * shared >= percent * (size + sizes[some] - shared)]
            joined = [y for y in linked.tolist() if groups.join(x, y)]
            links += [(int(order[x]), int(order[y])) for y in joined]
            if joined and len(found):
                root = groups.root(x)
                found = found[[groups.root(y) != root for y in found.tolist()]]
    return links


def _sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, digest and band keys of each document's set; digest and keys are null if it is empty."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bands = WordHashes(), Bands(percent)
        for batch in slices(batches):
            sets = [ngram_set(t, words, hashes) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([bands.of(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _families(distinct: DataFrame) -> DataFrame:
    """Texts that may have links, as ``node``, with the smallest one that bands lead to, ``root``."""
    keyed = distinct.select(F.explode("keys").alias("key"), "doc_id")
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
    return connected_components(keyed.join(hubs.where("n > 1"), "key")
                                .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))


def _blocks() -> Column:
    """Number of blocks for ``texts`` that have so many ``ngrams`` in all."""
    return F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("ngrams") / BLOCK_NGRAMS))


def _sizes(members: DataFrame, group: str) -> DataFrame:
    return members.groupBy(group).agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("ngrams"))


def _search_groups(distinct: DataFrame, families: DataFrame) -> DataFrame:
    """Members of families, each with the ``groups`` to search for its links.

    A text's group is its family. In a family of over ``MOST_BLOCKS`` blocks it is in one group for
    each band that it shares.
    """
    members = checkpointed(distinct.join(families.withColumnRenamed("node", "doc_id"), "doc_id"))
    large = _sizes(members, "root").where(_blocks() > MOST_BLOCKS).select("root")
    small = members.join(large, "root", "left_anti").select(
        "doc_id", "n_shingles", "digest", F.array("root").alias("groups"))
    keyed = members.join(large, "root").select("doc_id", "n_shingles", "digest", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key")
    return small.union(keyed.join(shared, "key").groupBy("doc_id", "n_shingles", "digest").agg(
        F.collect_list("key").alias("groups")))


def _member_sets(documents: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """Members with their sets, made again from their texts."""
    columns = ["doc_id", "groups", "n_shingles"]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            found = [ngram_set(t, words, hashes) for t in batch.column("bytes").to_pylist()]
            same = [xxhash.xxh3_128_digest(s) == d
                    for s, d in zip(found, batch.column("digest").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.array([s.tobytes() for s in found], pa.binary())],
                [*columns, "ngrams"]).filter(pa.array(same, pa.bool_()))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("bytes"))
    return texts.join(members, "doc_id").select(*columns, "digest", "bytes").mapInArrow(
        sets, "doc_id long, groups array<long>, n_shingles long, ngrams binary")


def _links(sets: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the linked members of each group."""
    dealt = sets.withColumn("group", F.explode("groups")).join(
        sizes.select("group", _blocks().alias("blocks")), "group").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    # Each member goes to every pair of blocks that has its own.
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        # An id may have several texts, whose links all count.
        rows = rows.drop_duplicates(["doc_id", "ngrams"]).sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        found = joining_links([np.frombuffer(s, np.uint64) for s in rows["ngrams"]],
                              rows["block"].to_numpy(), percent) if len(rows) > 1 else []
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    return (paired.select("group", low.alias("low"), high.alias("high"), "block", "doc_id", "ngrams")
            .groupBy("group", "low", "high").applyInPandas(search, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked when the Jaccard similarity of their sets of n-grams of ``words``
    words is ``percent`` or more. Empty and null texts are linked with nothing. A document without
    an id takes part, but names no group. Rows that share an id may differ in their texts;
    each text keeps its own links.
    """
    rows = checkpointed(_sketches(documents, words, percent))
    distinct = rows.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys"))
    distinct = checkpointed(distinct)
    members = checkpointed(_search_groups(distinct, _families(distinct)))
    sizes = _sizes(members.withColumn("group", F.explode("groups")), "group")
    roots = connected_components(_links(_member_sets(documents, members, words), sizes, percent))
    named = distinct.select("digest", "doc_id").join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("root", "doc_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
