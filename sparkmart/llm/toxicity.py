"""Toxicity of texts: a linear classifier over character n-grams.

Each hashed n-gram that a text contains is one feature, scaled by its naive Bayes log-count ratio
(how much likelier it is in toxic than in other texts). A logistic regression over the scaled
features, fitted on labelled texts, gives the weights. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .words import utf8

#: Hashed features: 2 to this power.
BITS = 18
ORDERS = (3, 4, 5)
#: Labelled texts that the classifier is fitted on, by label: about so many at most.
MOST_FITTED = {1: 1_200, 0: 2_400}
#: From this score on a text counts as toxic.
TOXIC = 0.5


def ngram_features(text: bytes, stamp: np.ndarray) -> np.ndarray:
    """The distinct hashed n-grams of a text, letters A-Z lower-cased and white space as blanks.

    ``stamp`` is scratch space of ``2 ** BITS`` integers, whatever it holds.
    """
    codes = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8)
    found, rolled = [], codes.astype(np.uint32)
    for n in range(2, max(ORDERS) + 1):
        if len(codes) < n:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in ORDERS:
            found.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    if not found:
        return np.zeros(0, np.uint32)
    every = np.concatenate(found)
    place = np.arange(len(every), dtype=np.int32)
    stamp[every] = place
    return every[stamp[every] == place]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram, and the log-odds of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        stamp = np.zeros(2 ** BITS, np.int32)
        logits = np.array([self.weights[ngram_features(t, stamp)].sum() for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(logits + self.bias, -50, 50)))


def fit_texts(texts: list[bytes], labels: np.ndarray, rounds: int = 40,
              penalty: float = 3e-3) -> ToxicityModel:
    """Fit on texts in memory. With one class only, every text scores near that class."""
    labels = np.asarray(labels, np.float32)
    stamp = np.zeros(2 ** BITS, np.int32)
    rows = [ngram_features(t, stamp) for t in texts]
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(prior / (1 - prior)))
    seen, positive = np.zeros(2 ** BITS), np.zeros(2 ** BITS)
    for row, label in zip(rows, labels):
        seen[row] += 1
        positive[row] += label
    if not seen.any() or not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(2 ** BITS, np.float32), bias)
    ratio = np.log((positive + 1) / (labels.sum() + 2)) - np.log(
        (seen - positive + 1) / (len(labels) - labels.sum() + 2))
    ratio[(seen < 5) | (np.abs(ratio) < 0.5)] = 0
    # Row by row, only telling features are kept, which bounds the memory of what follows.
    for place, row in enumerate(rows):
        rows[place] = row[ratio[row] != 0]
    of_row = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    flat = np.concatenate(rows).astype(np.intp)
    scaled = ratio[flat].astype(np.float32)
    # Gradient descent with momentum; the step follows from the largest row norm.
    weight = np.zeros(2 ** BITS)
    moment, square = np.zeros(2 ** BITS + 1), np.zeros(2 ** BITS + 1)
    for turn in range(1, rounds + 1):
        logits = np.bincount(of_row, scaled * weight[flat], len(rows)) + bias
        error = 1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels
        slope = np.append(np.bincount(flat, scaled * error[of_row], 2 ** BITS) / len(rows)
                          + penalty * weight, error.mean())
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        step = 0.05 * (moment / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-6)
        weight -= step[:-1]
        bias -= float(step[-1])
    return ToxicityModel((weight * ratio).astype(np.float32), bias)


def fit(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Fit on a bounded sample of the documents with a label ``toxic``.

    With ``usable``, a condition on ``doc_id``, only labels for which it holds are read.
    """
    texts, known, _ = labelled_sample(documents, labels, "toxic", MOST_FITTED, usable)
    return fit_texts(texts, known)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score of the column's whole text, 0 to 1; a null or empty text gets the score of no n-grams."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(batch.to_pylist()))

    return scored(utf8(text))
