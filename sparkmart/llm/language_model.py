"""A hidden Markov language model, trained on all given texts, and unigram statistics beside it.

Latent states emit symbols. Every very frequent word is a symbol of its own; the others share one
with words of a similar ending, and their part of it follows their count. So the model keeps its
size, while the counts grow with the corpus. Baum-Welch rounds sum expected counts over all
partitions. A text's likelihood is exact: a scaled forward recursion over all of its words and the
end, times each word's part of its symbol.

Words are runs without white space, letters A-Z lower-cased; every text ends with an end token.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .words import slices, utf8

STATES = 8
ROUNDS = 8
#: Words with this share of all tokens are symbols of their own: at most as many as its inverse.
OWN_SYMBOL = 1 / 2_000
#: Words with this share of all tokens are looked up inside tasks; the rarer ones are joined.
FREQUENT = 1 / 100_000
#: Symbols that the other words share.
SHARED = 64
#: Longer texts are cut into segments of so many tokens for training, never for scoring.
SEGMENT = 128
LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shared_symbol(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % SHARED


@dataclass(frozen=True)
class Vocabulary:
    """Token counts of the training texts, as far as tasks need them at hand."""

    tokens: int
    distinct: int
    texts: int
    #: Log of the count plus one, and symbol, of each frequent word.
    frequent: dict[bytes, tuple[float, int]]
    #: Log of what all words of each shared symbol count together.
    shared: np.ndarray

    @property
    def symbols(self) -> int:
        """Shared symbols, the end token, then one for each very frequent word."""
        return SHARED + 1 + sum(s > SHARED for _, s in self.frequent.values())


class WordCodes(dict):
    """A number for each word: the shared symbol of a rarer word, then one per frequent word.

    ``counted``, ``parts`` and ``symbols`` hold, by that number, the log of the count plus one, the
    log of the word's part of its symbol as far as it is known here, and the symbol.
    """

    def __init__(self, known: Vocabulary):
        super().__init__((word, SHARED + i) for i, word in enumerate(known.frequent))
        logs, symbols = (np.array(x) for x in zip(*known.frequent.values())) if known.frequent else (
            np.zeros(0), np.zeros(0, int))
        self.counted = np.append(np.zeros(SHARED), logs)
        self.symbols = np.append(np.arange(SHARED), symbols).astype("<u2")
        shared = np.append(known.shared, np.zeros(1))[np.minimum(self.symbols, SHARED)]
        self.parts = np.where(self.symbols < SHARED, self.counted - shared, 0.0)

    def __missing__(self, word: bytes) -> int:
        return shared_symbol(word)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word`` as bytes, and ``n``."""
    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), *LETTERS)
    words = texts.select(F.explode(F.split(lower, "[ \t-\r]+")).alias("word"))
    return words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n")).select(
        F.col("word").cast("binary").alias("word"), "n")


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Totals and frequent words of stored counts; the end token counts once for each text."""
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    tokens = (total["n"] or 0) + texts
    rows = counts.where(F.col("n") >= tokens * FREQUENT).collect()
    own = sorted(bytes(r["word"]) for r in rows if r["n"] >= tokens * OWN_SYMBOL)
    symbols = {word: SHARED + 1 + i for i, word in enumerate(own)}
    frequent = {bytes(r["word"]): (math.log10(r["n"] + 1), symbols.get(
        bytes(r["word"]), shared_symbol(bytes(r["word"])))) for r in rows}
    ending = F.crc32(F.expr("substring(word, -2, 2)")) % SHARED
    shared = np.zeros(SHARED)
    for r in (counts.where(F.col("n") < tokens * OWN_SYMBOL).groupBy(ending.alias("symbol"))
              .agg(F.sum(F.col("n") + 1).alias("n")).collect()):
        shared[r["symbol"]] = r["n"]
    return Vocabulary(tokens, total["words"] + bool(texts), texts, frequent, np.log10(shared + 1))


def encoded(texts: DataFrame, known: Vocabulary) -> DataFrame:
    """Symbols of each text, sums over its frequent words, and its rarer words with their counts.

    ``texts`` has ``row``, ``doc_id``, ``training`` and ``text``. ``counted`` sums log counts for the
    unigram score, ``parts`` the logs of words' parts of their symbols.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, codes = math.log10(known.texts + 1), WordCodes(known)
        for batch in slices(batches):
            rows, rare, times, ends = [], [], [], [0]
            for text in batch.column(3).to_pylist():
                words = text.lower().split()
                found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
                seldom = np.nonzero(found < SHARED)[0].tolist()
                tally = Counter([words[i] for i in seldom])
                rare += tally.keys()
                times += tally.values()
                ends.append(len(rare))
                rows.append((len(words) + 1, len(words) - len(seldom) + int(known.texts > 0),
                             end + codes.counted[found].sum(), codes.parts[found].sum(),
                             np.append(codes.symbols[found], np.uint16(SHARED)).tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            counts = pa.StructArray.from_arrays(
                [pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *map(pa.array, columns, kinds),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), counts)],
                ["row", "doc_id", "training", "tokens", "seen", "counted", "parts", "symbols", "rare"])

    return texts.select("row", "doc_id", "training", utf8("text")).mapInArrow(
        encode, "row long, doc_id long, training boolean, tokens long, seen long, counted double, "
                "parts double, symbols binary, rare array<struct<word:binary,times:long>>")


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities of first states, of states within a text, of steps, and of symbols by state."""

    first: np.ndarray
    steady: np.ndarray
    steps: np.ndarray
    emitted: np.ndarray

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log-likelihood of each symbol sequence, all by one recursion side by side."""
        found, order = np.zeros(len(texts)), np.argsort([-len(t) for t in texts], kind="stable")
        table = _side_by_side([texts[i] for i in order])
        total, state = np.zeros(len(texts)), None
        for symbols in table:
            state = (self.first if state is None else state[:len(symbols)] @ self.steps
                     ) * self.emitted[symbols]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:len(symbols)] += np.log10(scale)
        found[order] = total
        return found

    def expected_counts(self, segments: list[np.ndarray], opening: np.ndarray) -> np.ndarray:
        """Expected first states, steps and emissions of segments, longest first, in one vector.

        ``opening`` tells which segments begin a text.
        """
        table = _side_by_side(segments)
        shown = [self.emitted[symbols] for symbols in table]
        states, scales, counts = [], [], np.zeros_like(self.emitted)
        every, back = np.ones((len(self.steps), 1)), np.ascontiguousarray(self.steps.T)
        state = np.where(opening[:, None], self.first, self.steady)
        for t, likely in enumerate(shown):
            state = (state[:len(likely)] @ self.steps if t else state) * likely
            scales.append(1 / (state @ every))
            state *= scales[-1]
            states.append(state)
        steps, later = np.zeros_like(self.steps), np.ones_like(states[-1])
        shares = [None] * len(table)
        for t in range(len(table) - 1, -1, -1):
            if t < len(table) - 1:
                ahead = later * shown[t + 1]
                ahead *= scales[t + 1]
                steps += states[t][:len(ahead)].T @ ahead
                later = ahead @ back
                if len(later) < len(states[t]):  # segments that end here have nothing after them
                    later = np.concatenate([later, np.ones((len(states[t]) - len(later), len(back)))])
            shares[t] = states[t] * later
        flat, share = np.concatenate(table), np.concatenate(shares)
        for k in range(share.shape[1]):
            counts[:, k] = np.bincount(flat, share[:, k], len(counts))
        return np.concatenate([shares[0][opening].sum(0), (steps * self.steps).ravel(),
                               counts.ravel()])


def _side_by_side(sequences: list[np.ndarray]) -> list[np.ndarray]:
    """For each place, the symbols of all sequences that reach it; sequences come longest first."""
    lengths = np.array([len(s) for s in sequences])
    flat = np.concatenate(sequences) if len(sequences) else np.zeros(0, int)
    starts = np.cumsum(lengths) - lengths
    reached = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    return [flat[starts[:n] + t] for t, n in enumerate(reached)]


def _from_counts(counts: np.ndarray, symbols: int) -> HiddenMarkovModel:
    first, steps, emitted = np.split(counts + 0.01, [STATES, STATES + STATES * STATES])
    steps, emitted = steps.reshape(STATES, STATES), emitted.reshape(symbols, STATES)
    states = emitted.sum(0)
    return HiddenMarkovModel(first / first.sum(), states / states.sum(),
                             steps / steps.sum(1, keepdims=True), emitted / states)


def trained(texts: DataFrame, symbols: int, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over the column ``symbols`` of all texts.

    The start is random but fixed, with states that mostly stay, as languages and styles do.
    """
    size = STATES + STATES * STATES + symbols * STATES
    start = np.random.default_rng(5).random(size) ** 4
    start[STATES:STATES + STATES * STATES] = (np.eye(STATES) * STATES + 0.5).ravel()
    model = _from_counts(start, symbols)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in slices(batches):
            cut = [(s[i:i + SEGMENT], i == 0) for b in batch.column(0).to_pylist()
                   for s in [np.frombuffer(b, "<u2")] for i in range(0, len(s), SEGMENT)]
            cut.sort(key=lambda c: -len(c[0]))
            for i in range(0, len(cut), 4_096):
                segments, opening = zip(*cut[i:i + 4_096])
                total += model.expected_counts(list(segments), np.array(opening))
        place = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["i", "n"])

    for _ in range(rounds):
        rows = texts.select("symbols").mapInArrow(expected, "i long, n double").groupBy("i").agg(
            F.sum("n").alias("n")).collect()
        counts = np.zeros(size)
        for r in rows:
            counts[r["i"]] = r["n"]
        model = _from_counts(counts, symbols)
    return model


def language_scores(documents: DataFrame, training: Column) -> DataFrame:
    """Scores of every document under a model of those for which ``training`` holds.

    Returns ``doc_id``, ``held_out`` (not in training), ``n_tokens`` with the end, ``n_known`` of
    them seen in training, ``train_tokens``, ``base_score`` by single words with one added to each
    count, and ``score``, both as log10 probabilities. A null text counts as empty: the end only.
    """
    spark = documents.sparkSession
    counts_path, texts_path = run_folder(spark, "word-counts"), run_folder(spark, "encoded-texts")
    learnt = documents.where(training)
    word_counts(learnt).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    known = vocabulary(counts, learnt.count())
    numbered = documents.select(F.monotonically_increasing_id().alias("row"),
                                F.col("doc_id").cast("long").alias("doc_id"), "text",
                                F.coalesce(training, F.lit(False)).alias("training"))
    # Stored once, row numbers stay the same for the joins below, whatever the ids are.
    encoded(numbered, known).write.parquet(texts_path)
    texts = spark.read.parquet(texts_path)
    model = trained(texts.where("training"), known.symbols)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s, "<u2") for s in batch.column(5).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(model.log10_likelihoods(found))],
                ["row", "doc_id", "training", "tokens", "sums", "likelihood"])

    scored = texts.select("row", "doc_id", "training", "tokens",
                          F.struct("seen", "counted", "parts").alias("sums"), "symbols").mapInArrow(
        likelihoods, "row long, doc_id long, training boolean, tokens long, "
                     "sums struct<seen:long,counted:double,parts:double>, likelihood double")
    rare = (texts.select("row", F.explode("rare").alias("r")).select("row", "r.*")
            .join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs")))
    logs, times = F.coalesce("logs", F.lit(0.0)), F.coalesce("times", F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", (~F.col("training")).alias("held_out"), F.col("tokens").alias("n_tokens"),
        (F.col("sums.seen") + times).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("sums.counted") + logs
         - F.col("tokens") * math.log10(known.tokens + known.distinct + 1)).alias("base_score"),
        (F.col("likelihood") + F.col("sums.parts") + logs).alias("score"))
