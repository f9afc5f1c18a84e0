"""Packing of tokenised documents into training sequences with little padding.

A document longer than the window is cut at multiples of it, so only the last piece of each
document is shorter. Pieces are dealt into shards of bounded size. In a shard, combinations of up
to three piece lengths that fill a window are enumerated over coarse lengths, non-negative least
squares finds how often to use each so that the histogram of lengths is met, and the counts are
rounded down. The last piece of a combination is the longest one that still fits. What remains is
packed greedily, longest pieces first.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 1024
#: Lengths are binned to this many steps of a window when combinations are planned.
STEPS = 64
#: Documents whose pieces are packed together, on average, and bytes of their texts at most.
SHARD_DOCUMENTS, SHARD_BYTES = 3_000, 32 << 20
#: Token that ends each document.
END = 0
#: How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def vocabulary(content: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file's content.

    The file writes each byte as one visible character: those that have one as themselves, the
    others as the characters from number 256 on. Ids follow the order of merges, which is all that
    tiktoken needs to return the same ids several times faster.
    """
    stored = json.loads(content)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in stored["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Ids of the whole text, then ``END``, as little-endian unsigned 32-bit integers."""
    return np.array([*encoding.encode(text, allowed_special="all"), END], "<u4")


def token_pieces(documents: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pieces of at most ``window`` tokens of every document, with their ids as bytes.

    ``tokenizer`` is the path of a byte-level vocabulary file, which is read here and sent along. A
    null or empty text is one piece that holds the end token only.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(content)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = token_ids(text, encoding)
                rows += [(doc_id, at, min(window, len(ids) - at), len(ids),
                          ids[at:at + window].tobytes()) for at in range(0, len(ids), window)]
                if len(rows) >= 4_000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    ).mapInArrow(pieces, PIECE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["doc_id", "start", "length", "doc_tokens", "ids"])


def combinations(steps: int = STEPS) -> np.ndarray:
    """Every combination of one to three lengths whose sum is ``steps``; 0 stands for none."""
    return np.array([(steps - b - c, b, c) for c in range(steps // 3 + 1)
                     for b in range(c, (steps - c) // 2 + 1)])


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The non-negative vector whose product with ``matrix`` is closest to ``target``.

    Active-set method: the column with the steepest gain joins, and columns whose weight would
    fall below zero leave.
    """
    weights, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(3 * matrix.shape[1]):
        gain = np.where(active, -np.inf, matrix.T @ (target - matrix @ weights))
        if gain.max() <= 1e-6 * max(target.max(), 1):
            break
        active[gain.argmax()] = True
        while True:
            solved = np.zeros_like(weights)
            solved[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            low = active & (solved <= 1e-9)
            if not low.any():
                break
            step = np.min(weights[low] / np.maximum(weights[low] - solved[low], 1e-12))
            weights += step * (solved - weights)
            active &= weights > 1e-9
            weights[~active] = 0
        weights = solved
    return weights


def plan(lengths: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of coarse lengths, longest first, and how often to use each."""
    coarse = -(-lengths * STEPS // window)
    histogram = np.bincount(coarse, minlength=STEPS + 1)[1:].astype(float)
    combos = combinations()
    matrix = np.zeros((STEPS + 1, len(combos)))
    for column in combos.T:
        np.add.at(matrix, (column, np.arange(len(combos))), 1)
    repeats = non_negative_least_squares(matrix[1:], histogram)
    return [(tuple(int(x) for x in c if x), int(n)) for c, n in zip(combos, repeats) if n >= 1]


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; sequences hold at most ``window`` tokens."""
    order = np.argsort(lengths, kind="stable")
    free, rows = lengths[order].tolist(), order.tolist()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0

    def take(place: int, at: int) -> int:
        row, length = rows.pop(place), free.pop(place)
        sequence[row], offset[row] = made, at
        return at + length

    for combo, repeats in plan(lengths, window):
        for _ in range(repeats):
            filled = 0
            for part in combo[:-1]:
                # The longest free piece of the part's bin.
                place = bisect_right(free, part * window // STEPS) - 1
                if place >= 0 and free[place] > (part - 1) * window // STEPS:
                    filled = take(place, filled)
            while free and (place := bisect_right(free, window - filled) - 1) >= 0:
                if filled and free[place] < (combo[-1] - 1) * window // STEPS:
                    break
                filled = take(place, filled)
            made += filled > 0
    while free:
        filled = take(len(free) - 1, 0)
        while (place := bisect_right(free, window - filled) - 1) >= 0:
            filled = take(place, filled)
        made += 1
    return sequence, offset


def shard_count(documents: DataFrame) -> int:
    """Shards that a table's pieces are packed in, by the number and the size of its texts."""
    size = documents.agg(F.count("*").alias("rows"), F.sum(F.octet_length(F.col("text").cast("string"))).alias("bytes")).first()
    return max(1, -(-size["rows"] // SHARD_DOCUMENTS), -(-(size["bytes"] or 0) // SHARD_BYTES))


def packed(pieces: DataFrame, shards: int, window: int = WINDOW) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``; other columns stay. Repeated rows and rows without
    an id are packed each. Every one of the ``shards`` is packed by itself, in one task."""
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence, offset = pack_lengths(rows["length"].to_numpy(), window)
        sequence += rows["shard"].to_numpy() << 32
        return rows.drop_columns("shard").append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    dealt = pieces.withColumn("shard", F.pmod(
        F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(shards)))
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("shard").applyInArrow(pack, f"{kind}, sequence_id long, offset long")
