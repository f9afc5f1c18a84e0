"""Spelling variants: words one edit apart, and the common form behind a rare one.

A list of words is searched in sorted order. Words that start alike share rows of the edit matrix
against a query, so each row is computed once for a whole range of the list, as its longest common
prefixes tell, and a range is skipped as soon as its shared start is over one edit away. A row needs
three cells: everything further from the diagonal is over one edit.

An edit leaves the first or the last half of a word as it is. So every word searches those that
share its first half, and in the list of reversed words those that share its last half. Lists are
cut into slices of equal size; a word goes to each slice that may hold words like it.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import slices, utf8

#: Runs of letters A-Z and U+00C0 to U+00FF; each letter is one byte in Latin-1.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 500_000
#: Words in a slice of a sorted list, at most about.
SLICE = 25_000
#: Code points that the start of a slice keeps at most.
START = 64
#: How much more frequent than a word its form must be.
TIMES = 10


def word_counts(documents: DataFrame, shortest: int = 7, fewest: int = 2, damaged: int = 31) -> DataFrame:
    """Words of all texts and how often they occur: ``word``, ``n``.

    A word is a run of letters with A-Z in lower case. To give the search known misspellings, a
    run loses a letter if ``damaged`` divides the CRC-32 of its document's id and itself; 0 changes
    none. Words under ``shortest`` letters or ``fewest`` occurrences are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in slices(batches):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                start = zlib.crc32(b"%s:" % doc_id)
                for word, times in Counter(LETTERS.findall(text.lower().decode(errors="replace"))).items():
                    if len(word) < shortest:
                        continue
                    if damaged and (code := zlib.crc32(word.encode(), start)) % damaged == 0:
                        place = code % len(word)
                        word = word[:place] + word[place + 1:]
                        if len(word) < shortest:
                            continue
                    counts[word] += times
                if len(counts) >= COUNTED:
                    yield counted()
        yield counted()

    ids = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    found = documents.select(ids.alias("id"), utf8("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def flattened(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters in a row, and where each word starts in it and how long it is."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes


class SortedWords:
    """A sorted list of distinct words, given as Latin-1 bytes, that queries search together."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.letters, self.offsets, self.sizes = flattened(words)
        self.shared = self.common_prefixes()
        order = np.argsort(self.shared, kind="stable")
        bounds = np.searchsorted(self.shared[order], np.arange(self.sizes.max(initial=0) + 2))
        #: For each number of letters, places whose word shares just so many with the word before.
        self.breaks = [order[a:b] for a, b in zip(bounds, bounds[1:])]

    def common_prefixes(self) -> np.ndarray:
        """Letters that each word shares with the one before it."""
        shared, alike = np.zeros(len(self.words), np.int64), np.arange(1, len(self.words))
        depth = 0
        while len(alike):
            alike = alike[np.minimum(self.sizes[alike - 1], self.sizes[alike]) > depth]
            alike = alike[self.letters[self.offsets[alike - 1] + depth]
                          == self.letters[self.offsets[alike] + depth]]
            depth += 1
            shared[alike] = depth
        return shared

    def one_edit_away(self, queries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places: queries, and words one edit away that start with a query's first half."""
        letters, offsets, sizes = flattened(queries)
        halves = [q[:len(q) // 2] for q in queries]
        low = np.array([bisect_left(self.words, h) for h in halves], np.int64)
        high = np.array([bisect_left(self.words, h + b"\xff" * (len(q) + 2 - len(h)))
                         for h, q in zip(halves, queries)], np.int64)
        query = np.flatnonzero(high > low)
        start, found = sizes // 2, []
        # Ranges of the list that share ``depth`` letters, and each one's row of the edit matrix:
        # edits to the query's first depth - 1, depth and depth + 1 letters.
        waiting = query[np.argsort(start[query], kind="stable")]
        ranges = np.zeros((3, 0), np.int64)
        rows = np.zeros((3, 0), np.int8)
        depth = 0
        while len(waiting) or ranges.shape[1]:
            if not ranges.shape[1]:
                depth = int(start[waiting[0]])
            entering = int(np.searchsorted(start[waiting], depth, "right"))
            new, waiting = waiting[:entering], waiting[entering:]
            ranges = np.concatenate([ranges, [new, low[new], high[new]]], axis=1)
            rows = np.concatenate([rows, np.repeat(np.array([[1], [0], [1]], np.int8), len(new), 1)], axis=1)
            # A word that ends here is the first of its range.
            query, first, last = ranges
            ended = self.sizes[first] == depth
            cell = sizes[query] - depth + 1
            near = np.flatnonzero(ended & (cell >= 0) & (cell <= 2))
            near = near[rows[cell[near], near] == 1]
            found.append(ranges[:2, near])
            first = first + ended
            left = first < last
            query, first, last, rows = query[left], first[left], last[left], rows[:, left]
            # Cut every range where its words go on with different letters.
            breaks = self.breaks[depth] if depth < len(self.breaks) else np.zeros(0, np.int64)
            after, until = np.searchsorted(breaks, first, "right"), np.searchsorted(breaks, last)
            parts = until - after + 1
            source = np.repeat(np.arange(len(first)), parts)
            number = np.arange(len(source)) - np.repeat(np.cumsum(parts) - parts, parts)
            edges = np.append(breaks, 0)
            begin = np.where(number == 0, first[source], edges[after[source] + number - 1])
            end = np.where(number == parts[source] - 1, last[source], edges[np.minimum(
                after[source] + number, len(breaks))])
            rows = self.next_rows(rows[:, source], self.letters[self.offsets[begin] + depth], letters,
                                  offsets[query[source]], sizes[query[source]], depth)
            kept = rows.min(0) <= 1
            ranges, rows = np.stack([query[source], begin, end])[:, kept], rows[:, kept]
            depth += 1
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]

    @staticmethod
    def next_rows(rows: np.ndarray, letter: np.ndarray, letters: np.ndarray, offsets: np.ndarray,
                  sizes: np.ndarray, depth: int) -> np.ndarray:
        """Rows after one more letter of the list's words; 2 stands for all higher numbers."""
        def differs(place: int) -> np.ndarray:
            inside = (place >= 0) & (sizes > place)
            return np.where(inside, letters[np.where(inside, offsets + place, 0)] != letter, 2)

        before = np.minimum(rows[0] + differs(depth - 1), rows[1] + 1)
        same = np.minimum(np.minimum(rows[1] + differs(depth), rows[2] + 1), before + 1)
        same = np.where(sizes > depth, same, 2)
        after = np.minimum(rows[2] + differs(depth + 1), same + 1)
        after = np.where(sizes > depth + 1, after, 2)
        return np.minimum(np.stack([before, same, after]), 2).astype(np.int8)


def may_begin(word: str, start: str) -> bool:
    """Whether a word one edit away from ``word``, or itself, can begin with ``start``."""
    same = next((i for i, (a, b) in enumerate(zip(word, start)) if a != b), min(len(word), len(start)))
    rest, size = start[same + 1:], len(start)
    return same == size or rest in (word[same + 1:size], word[same:size - 1]) or \
        start[same:] == word[same + 1:size + 1]


def slices_of(word: str, starts: list[str]) -> list[int]:
    """Slices of a sorted list that may hold the word's variants with the same first half; its own
    slice comes first. ``starts`` holds the least word of every slice but the first."""
    half, own = word[:len(word) // 2], bisect_right(starts, word)
    first, last = bisect_right(starts, half), bisect_right(starts, half + "\xff" * (len(word) + 2))
    return [own] + [i for i in range(first, last + 1) if i != own and (
        i in (first, last) or may_begin(word, os.path.commonprefix(starts[i - 1:i + 1])))]


def variants_by_half(counts: DataFrame, backwards: bool) -> DataFrame:
    """Variants that share the first half of each word, or ``backwards`` only its last half.

    Columns: ``word``, ``near`` (their number), and ``form`` and ``form_n``, the most frequent one.
    """
    key = F.reverse("word") if backwards else F.col("word")
    words = counts.select(key.alias("key"), "n")
    wanted = max(1, counts.count() // SLICE)
    starts = sorted(r["start"] for r in words.repartitionByRange(wanted, "key").groupBy(
        F.spark_partition_id()).agg(F.min(F.substring("key", 1, START)).alias("start")).collect())[1:]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to = [slices_of(word, starts) for word in batch.column("key").to_pylist()]
            rows = np.repeat(np.arange(len(to)), [len(t) for t in to])
            home = np.diff(rows, prepend=-1) > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for t in to for i in t], pa.int32()), pa.array(home),
                 *(column.take(pa.array(rows)) for column in batch.columns)], ["slice", "home", "key", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.concat_batches(batches)
        home = rows.filter(rows.column("home")).sort_by("key")
        queries = [w.encode("latin-1") for w in rows.column("key").to_pylist()]
        listed = [w.encode("latin-1") for w in home.column("key").to_pylist()]
        query, near = SortedWords(listed).one_edit_away(queries)
        if backwards:  # Those that also share the first half were found in the other list.
            ends = [q[len(q) - len(q) // 2:] for q in queries]
            new = np.fromiter((not listed[b].endswith(ends[a]) for a, b in
                               zip(query.tolist(), near.tolist())), bool, len(query))
            query, near = query[new], near[new]
            listed = [w[::-1] for w in listed]
        order, n = np.argsort(np.array(listed, object), kind="stable"), home.column("n").to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        best = np.lexsort((rank[near], -n[near], query))
        query, near = query[best], near[best]
        first = np.flatnonzero(np.diff(query, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([queries[i][::-1 if backwards else 1].decode("latin-1") for i in query[first].tolist()],
                      pa.string()),
             pa.array(np.diff(first, append=len(query)), pa.int64()),
             pa.array([listed[i].decode("latin-1") for i in near[first].tolist()], pa.string()),
             pa.array(n[near[first]], pa.int64())], ["word", "near", "form", "form_n"])

    return (words.mapInArrow(deal, "slice int, home boolean, key string, n long")
            .repartitionById(len(starts) + 1, "slice").select("home", "key", "n")
            .mapInArrow(search, "word string, near long, form string, form_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead in the end. ``forms`` has ``word`` and ``form``.

    Each round doubles how far a word sees. As counts rise from form to form, no chain is long.
    """
    roots, moved = checkpointed(forms.select("word", F.col("form").alias("root"))), 1
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        seen = checkpointed(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots, moved = seen.select("word", "root"), seen.where("moved").limit(1).count()
    return roots


def spelling_variants(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """Every word of ``counts`` with its variants: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``n_near`` counts words one inserted, deleted or replaced letter away. The most frequent of them
    (of equals the first in code-point order) is the word's form, if it occurs at least ``times`` as
    often; ``root`` follows forms to the last, and is the word itself if it has none.
    """
    counts = checkpointed(counts)
    near = variants_by_half(counts, False).union(variants_by_half(counts, True)).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    best = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    found = checkpointed(counts.join(near, "word", "left").select(
        "word", best["form"].alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        (-best["less"]).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
