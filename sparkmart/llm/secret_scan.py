"""Secrets in texts: known patterns, and strings that look random.

Three patterns find assigned, access-key and hexadecimal secrets. Any other long run of key
characters is compared under two character Markov models, one of random strings and one of ordinary
identifiers; where the log-likelihood ratio favours random clearly enough, the run is a secret too.
Positions are code points from 0, ends exclusive. Null and empty texts hold no secrets.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A whole run of hexadecimal digits; the look-behind keeps the search linear.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Runs that the Markov models judge.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: A random run has letters; long numbers don't.
LETTER = re.compile(r"[A-Za-z]")
#: Transitions that overall frequencies count as.
PRIOR = 20
#: Different characters that a random run has at least; rulers and fillers have fewer.
LEAST_VARIETY = 8
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Transitions that a word counts as at most, however long it is.
WORD_WEIGHT = 40
#: Times that the model of identifiers is fitted at most, each time without random-looking words.
FITS = 8
#: Mean ratio above which a word is left out of the second fit. The first one still has random words
#: among the ordinary, so it rates them too low; later fits leave out what is likelier random.
DOUBTFUL = -0.5
#: Random strings generated to teach the other model.
RANDOM_STRINGS = 6_000


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three patterns, leftmost and non-overlapping within each."""
    found = []
    if "=" in text or ":" in text:
        lower = text.lower()
        if any(word in lower for word in KEYWORDS):
            found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


SIZE = len(ALPHABET) + 1
_CODES = np.full(256, len(ALPHABET), np.uint8)
_CODES[np.frombuffer(ALPHABET, np.uint8)] = np.arange(len(ALPHABET))


def _pairs(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code of each transition within the strings, and the number of the string it lies in."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    codes = _CODES[np.frombuffer("".join(strings).encode("ascii", "replace"), np.uint8)]
    owner = np.repeat(np.arange(len(strings)), lengths)
    within = owner[:-1] == owner[1:]
    return (codes[:-1].astype(np.int64) * SIZE + codes[1:])[within], owner[:-1][within]


def transitions(strings: Iterable[str], model: RandomnessModel | None = None,
                most: float = 0.0) -> np.ndarray:
    """How often each character follows each other; characters outside the alphabet are one.

    Long strings count with less weight. Those with a mean ratio over ``most`` under ``model``, if it
    is given, don't count.
    """
    strings = list(strings)
    pairs, owner = _pairs(strings)
    sizes = np.maximum(np.bincount(owner, minlength=len(strings)), 1)
    weights = np.minimum(1, WORD_WEIGHT / sizes)
    if model is not None:
        weights[np.bincount(owner, model.ratios.ravel()[pairs], len(strings)) > most * sizes] = 0
    return np.bincount(pairs, weights[owner], SIZE * SIZE).reshape(SIZE, SIZE)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each transition, random strings against identifiers."""

    ratios: np.ndarray
    #: Mean ratio per transition from which a run counts as random.
    least: float = 3.3

    def ratio(self, run: str, beyond: np.ndarray | None = None) -> float:
        """Mean ratio of a run's transitions, or of those to or from the characters ``beyond``."""
        codes = _CODES[np.frombuffer(run.encode("ascii", "replace"), np.uint8)]
        ratios = self.ratios[codes[:-1], codes[1:]]
        if beyond is not None:
            ratios = ratios[beyond[:-1] | beyond[1:]]
        return float(ratios.mean()) if len(ratios) else 0.0

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All spans of a text: those of the patterns, and random runs that reach beyond them.

        What lies beyond must look random too; a name before a secret doesn't.
        """
        known = pattern_spans(text)
        found = list(known)
        for m in RUN.finditer(text):
            if len(set(m[0])) < LEAST_VARIETY or not LETTER.search(m[0]) \
                    or self.ratio(m[0]) < self.least:
                continue
            beyond = np.ones(len(m[0]), bool)
            for _, start, end in known:
                beyond[max(0, start - m.start()):max(0, end - m.start())] = False
            if beyond.all() or beyond.any() and self.ratio(m[0], beyond) > 0:
                found.append(("random", *m.span()))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def fit_counts(random: np.ndarray, ordinary: np.ndarray) -> RandomnessModel:
    """Fit from the transitions of random and of ordinary strings.

    Ordinary strings count once more in capitals, so that words in capitals are ordinary too. After a
    character that was seen seldom, the overall frequency of each character counts more.
    """
    upper, capitals = np.arange(SIZE), np.zeros_like(ordinary)
    upper[26:52] -= 26
    np.add.at(capitals, (upper[:, None], upper), ordinary)
    logs = []
    for counts in (random, ordinary + capitals):
        overall = (counts.sum(0) + 1) / (counts.sum() + len(counts))
        logs.append(np.log((counts + PRIOR * overall) / (counts.sum(1, keepdims=True) + PRIOR)))
    return RandomnessModel(logs[0] - logs[1])


def fit_strings(random: Iterable[str], ordinary: Iterable[str]) -> RandomnessModel:
    """Fit from strings labelled as random and as ordinary."""
    return fit_counts(transitions(random), transitions(ordinary))


def random_strings(count: int) -> list[str]:
    """Strings as key generators write them: base 64, base 32 and hexadecimal digests in turn."""
    digests = [hashlib.sha256(str(n).encode()).digest() for n in range(count)]
    writers = (lambda d: base64.b64encode(d[:30]), lambda d: base64.b32encode(d[:20]),
               lambda d: d.hex().encode(), lambda d: base64.urlsafe_b64encode(d[:30]))
    return [writers[n % 4](d).decode() for n, d in enumerate(digests)]


def fit(documents: DataFrame) -> RandomnessModel:
    """Fit on generated random strings and on the distinct long words of all documents.

    Words inside a pattern's span are secrets and teach nothing about identifiers. Nor do words that
    look random themselves: the fit is repeated without them until no more are found.
    """
    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for _, start, end in sorted(pattern_spans(text), key=lambda s: s[1]):
                parts.append(text[at:max(at, start)])
                at = max(at, end)
            rows.append(list(set(re.findall(r"[A-Za-z0-9+/_=-]{8,}", " ".join([*parts, text[at:]])))))
        return pa.array(rows, pa.list_(pa.string()))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = checkpointed(documents.select(F.explode(words(text)).alias("word")).distinct())
    random, model, total = transitions(random_strings(RANDOM_STRINGS)), None, 0.0
    for done in range(FITS):
        ordinary = _summed_transitions(known, model, DOUBTFUL if done == 1 else 0.0)
        model = fit_counts(random, ordinary)
        if done > 1 and abs(ordinary.sum() - total) <= 1e-4 * total:
            break
        total = ordinary.sum()
    return model


def _summed_transitions(words: DataFrame, model: RandomnessModel | None, most: float) -> np.ndarray:
    """Transitions of all words in the table, summed in tasks."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SIZE, SIZE))
        for batch in batches:
            total += transitions(batch.column(0).to_pylist(), model, most)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total.ravel()[seen])],
                                         ["pair", "count"])

    counts = np.zeros(SIZE * SIZE)
    for row in words.mapInArrow(counted, "pair long, count double").groupBy("pair").agg(
            F.sum("count").alias("total")).collect():
        counts[row["pair"]] = row["total"]
    return counts.reshape(SIZE, SIZE)


def secret_spans(model: RandomnessModel, text: str = "text") -> Column:
    """The spans of secrets in the column's whole text, by start and then kind."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in model.spans(t)]
                            for t in batch.to_pylist()], kind)

    return spans(F.coalesce(F.col(text).cast("string"), F.lit("")))


def redacted(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with every span of secrets replaced by ``mark``; overlapping spans by one."""
    source, found = F.col(text), F.col(spans)
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(source, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = span["start"] >= done["at"]
        return F.struct(F.when(new, F.concat(done["kept"], gap, F.lit(mark)))
                        .otherwise(done["kept"]).alias("kept"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    def rest(done: Column) -> Column:
        return F.concat(done["kept"], F.substring(source, done["at"] + 1, F.length(source)))

    return F.when(F.size(found) > 0, F.aggregate(found, start, step, rest)).otherwise(source)
