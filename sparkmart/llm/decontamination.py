"""Benchmark passages in documents, also where some characters were edited.

Benchmark items are searched as overlapping passages of a dozen words or more, so that a copy may lack
words at its ends. A copy of a passage may differ by one edit for every 16 characters. Cut into one
piece more than that, the passage has at least one piece that is still exact in the copy. So all
pieces are searched in one pass over a text, and around each hit the edit distance is computed by
Myers' bit-parallel method. Both sides are compared
as lower-case words of letters and digits, one blank apart, with each UTF-8 byte as one character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import utf8

#: Words of a passage at least; shorter items are one passage, if they are long enough to search.
PASSAGE_WORDS = 12
#: Words from the start of one passage to that of the next.
STEP_WORDS = 4
#: Shorter passages, in characters, are found as exact whole words only.
SHORTEST = 32
#: Characters for each allowed edit.
PER_EDIT = 16
#: Items searched at once; larger benchmarks take one pass over the documents for each block.
BLOCK_ITEMS = 2_500
LEAKS = "array<struct<item_id:long,distance:int,found:int,passages:int>>"

_PLAIN = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain(text: bytes) -> str:
    """Lower-case words of a text, one blank apart."""
    lower = text.decode("utf-8", "replace").lower().encode()
    return b" ".join(lower.translate(_PLAIN).split()).decode("latin-1")


def edit_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into any part of ``text``."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    more, less, distance, best = full, 0, len(pattern), len(pattern)
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | ~(across | more) & full, more & across
        distance += bool(up & last) - bool(down & last)
        best = min(best, distance)
        up, down, kept = up << 1 & full, down << 1 & full, equal | less
        more, less = down | ~(kept | up) & full, up & kept
    return best


@dataclass(frozen=True)
class Passage:
    item_id: int | None
    #: With a blank at both ends if it is found as whole words only.
    text: str
    #: Tells items without an id apart.
    item_text: str = ""

    @property
    def item(self) -> tuple[bool, int, str]:
        return self.item_id is not None, self.item_id or 0, self.item_text

    @property
    def budget(self) -> int:
        return 0 if self.text.startswith(" ") else len(self.text) // PER_EDIT

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Start and text of one more piece than there may be edits."""
        count = self.budget + 1
        cuts = [len(self.text) * i // count for i in range(count + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))


def passages(item_id: int | None, text: bytes) -> list[Passage]:
    """Passages of an item: parts of about equal numbers of words, and overlapping ones of a dozen."""
    words = plain(text).split()
    if not words:
        return []
    parts = max(1, len(words) // PASSAGE_WORDS)
    cuts = [len(words) * i // parts for i in range(parts + 1)]
    last = max(0, len(words) - PASSAGE_WORDS)
    places = [*zip(cuts, cuts[1:]), *((a, min(a + PASSAGE_WORDS, len(words)))
                                      for a in (*range(0, last, STEP_WORDS), last))]
    found = (" ".join(words[a:b]) for a, b in dict.fromkeys(places))
    own = "" if item_id is not None else " ".join(words)
    return [Passage(item_id, p if len(p) >= SHORTEST else f" {p} ", own) for p in found]


class Searcher:
    """Finds the passages of a block of items in texts."""

    def __init__(self, block: list[Passage]):
        import ahocorasick

        self.block, self.totals = block, {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, passage in enumerate(block):
            self.totals[passage.item] = self.totals.get(passage.item, 0) + 1
            for start, piece in passage.pieces():
                pieces.setdefault(piece, []).append((number, start + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, uses)
        if pieces:
            self.automaton.make_automaton()

    def leaks(self, text: bytes) -> list[dict]:
        """Items with passages in a text: least distance, and how many of their passages it has."""
        if not self.block:
            return []
        words, best = f" {plain(text)} ", {}
        for end, uses in self.automaton.iter(words):
            for number, piece_end in uses:
                if best.get(number) == 0:
                    continue
                passage = self.block[number]
                start, budget = end + 1 - piece_end, passage.budget
                around = words[max(0, start - budget):start + len(passage.text) + budget]
                distance = 0 if passage.text in around else edit_distance(passage.text, around)
                if distance <= budget:
                    best[number] = min(distance, best.get(number, distance))
        items: dict[tuple, list[int]] = {}
        for number, distance in best.items():
            items.setdefault(self.block[number].item, []).append(distance)
        return [{"item_id": i[1] if i[0] else None, "distance": min(d), "found": len(d),
                 "passages": self.totals[i]}
                for i, d in sorted(items.items())]


def leaked_items(block: list[Passage], text: str = "text") -> Column:
    """Benchmark items of a block that the column's whole text has passages of."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()),
                               ("found", pa.int32()), ("passages", pa.int32())]))

    @F.arrow_udf(LEAKS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = Searcher(block)
        for batch in batches:
            yield pa.array([searcher.leaks(t) for t in batch.to_pylist()], kind)

    return found(utf8(text))


def passage_blocks(benchmark: DataFrame, short: bool = True) -> Iterator[list[Passage]]:
    """The benchmark's passages in blocks of bounded size; each text without an id is an item.

    Without ``short``, passages under ``SHORTEST`` characters are left out: ordinary texts hold them too.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), utf8("text").alias("text"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    own = F.xxhash64("item_id", F.when(F.col("item_id").isNull(), F.col("text")))
    for block in range(blocks):
        rows = items.where(F.pmod(own, F.lit(blocks)) == block).collect()
        rows = {(r["item_id"], bytes(r["text"])) for r in rows}
        yield [p for item_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
               for p in passages(item_id, text) if short or not p.text.startswith(" ")]
