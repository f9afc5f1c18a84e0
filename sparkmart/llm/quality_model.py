"""Quality of texts: a factorisation machine over words, structure and metadata.

The features of a text are its hashed words (weighted by frequency), statistics of its structure
and its stated length. Besides a weight, each feature has a short vector, and the product of two
vectors weighs the pair. The sum over all pairs is half of the squared sum less the sum of squares,
so a text is scored in time linear in its features. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .words import WordHashes, utf8

#: Hashed words: 2 to this power. Features of structure and metadata follow them.
BITS = 16
RANK = 6
STRUCTURE = ("bias", "upper", "digit", "symbol", "other_ascii", "blank", "word_length", "variety",
             "repeated_lines", "one_word_lines", "words", "stated_length")
SIZE = 2 ** BITS + len(STRUCTURE)
#: Labelled texts that the model is fitted on, by label: about so many at most.
MOST_FITTED = {1: 2_500, 0: 1_500}
#: From this score on a text counts as good.
GOOD = 0.7

#: Kind of each byte: 1 capital, 2 digit, 3 symbol, 4 other visible punctuation, 5 white space.
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in ((1, bytes(range(65, 91))), (2, b"0123456789"), (3, b"#*$%&|<>!@^~\\{}[]=+_"),
                      (4, b"\"'(),-./:;?`"), (5, b" \t\n\r\v\f")):
    _KINDS[np.frombuffer(_bytes, np.uint8)] = _kind


def features(text: bytes, stated: float | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text, each once, and their values. An empty text has structure only."""
    words = text.lower().split()
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=6) / max(len(text), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = max(len(words), 1)
    codes = (hashes.of(words) >> np.uint64(64 - BITS)).astype(np.int64)
    found, times = np.unique(codes, return_counts=True)
    structure = (1.0, *(2 * kinds[1:]), sum(map(len, words)) / count / 10, len(found) / count,
                 1 - len(set(lines)) / max(len(lines), 1),
                 sum(len(line.split(None, 1)) == 1 for line in lines) / max(len(lines), 1),
                 np.log1p(len(words)) / 10, np.log1p(max(stated or 0, 0)) / 10)
    return (np.concatenate([found, np.arange(2 ** BITS, SIZE)]),
            np.concatenate([times / np.sqrt((times ** 2.0).sum() + 1e-9), structure]))


@dataclass(frozen=True)
class QualityModel:
    """A weight and a vector for each feature."""

    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: list[bytes], stated: list[float | None]) -> np.ndarray:
        """Probability that each text is good."""
        hashes, logits = WordHashes(), np.zeros(len(texts))
        for row, (text, length) in enumerate(zip(texts, stated)):
            found, values = features(text, length, hashes)
            scaled = self.vectors[found] * values[:, None]
            logits[row] = self.weights[found] @ values + 0.5 * (
                scaled.sum(0) ** 2 - (scaled ** 2).sum(0)).sum()
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit_texts(texts: list[bytes], stated: list[float | None], labels: list[int],
              rounds: int = 80, penalty: float = 1e-4) -> QualityModel:
    """Fit on texts in memory by gradient descent over all of them in each round."""
    rng = np.random.default_rng(7)
    weights, vectors = np.zeros(SIZE), rng.normal(0, 0.05, (SIZE, RANK))
    if not texts:
        return QualityModel(weights.astype(np.float32), np.zeros((SIZE, RANK), np.float32))
    hashes = WordHashes()
    rows = [features(t, n, hashes) for t, n in zip(texts, stated)]
    starts = np.cumsum([0] + [len(f) for f, _ in rows[:-1]])
    flat, values = (np.concatenate(x) for x in zip(*rows))
    of_row = np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])
    # Only features that occur are fitted, and sums over each of them follow its sorted places.
    used, place = np.unique(flat, return_inverse=True)
    order = np.argsort(place, kind="stable")
    firsts = np.searchsorted(place[order], np.arange(len(used)))
    known = np.concatenate([weights[used][:, None], vectors[used]], 1)
    moment, square = np.zeros_like(known), np.zeros_like(known)
    labels = np.asarray(labels, float)
    for turn in range(1, rounds + 1):
        scaled = known[place] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums[:, 1:] ** 2 - np.add.reduceat(scaled[:, 1:] ** 2, starts)).sum(1)
        error = (1 / (1 + np.exp(-np.clip(sums[:, 0] + pairs, -50, 50))) - labels) / len(labels)
        slope = np.concatenate([np.ones((len(flat), 1)), sums[of_row, 1:] - scaled[:, 1:]], 1)
        slope *= (error[of_row] * values)[:, None]
        slope = np.add.reduceat(slope[order], firsts) + penalty * known
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        known -= 0.05 * (moment / (1 - 0.9 ** turn)) / (
            np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    vectors = np.zeros((SIZE, RANK))
    weights[used], vectors[used] = known[:, 0], known[:, 1:]
    return QualityModel(weights.astype(np.float32), vectors.astype(np.float32))


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
        stated: str = "n_chars") -> QualityModel:
    """Fit on a bounded sample of the documents with a label ``quality``.

    With ``usable``, a condition on ``doc_id``, only labels for which it holds are read.
    """
    texts, known, lengths = labelled_sample(documents, labels, "quality", MOST_FITTED, usable,
                                            F.col(stated).cast("double"))
    return fit_texts(texts, lengths, known)


def quality(model: QualityModel, text: str = "text", stated: str = "n_chars") -> Column:
    """Score of the column's whole text, 0 to 1; null counts as empty, a null length as 0."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lengths in batches:
            yield pa.array(model.scores(texts.to_pylist(), lengths.to_pylist()))

    return scored(utf8(text), F.col(stated).cast("double"))
