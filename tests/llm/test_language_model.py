import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm import language_model


def tokens(text):
    return re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or "")) + [None]


def test_unigram_scores(documents, prose):
    texts = [None, "", "The the É é", "  a\tb\x0bc\n", *(prose(i, 30 * i) for i in range(12))]
    rows = documents(texts).union(documents([(3, texts[3]), (None, "lost id")]))
    found = language_model.language_scores(rows, F.col("doc_id") % 3 != 2).collect()
    texts = [*enumerate(texts), (3, texts[3]), (None, "lost id")]
    counts = Counter(t for i, text in texts if i is not None and i % 3 != 2 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((-1 if i is None else i, i is None or i % 3 == 2, len(tokens(text)),
                       sum(counts[t] > 0 for t in tokens(text)), total,
                       round(sum(math.log10((counts[t] + 1) / (total + distinct + 1))
                                 for t in tokens(text)), 6)) for i, text in texts)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"],
                   r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)


def test_nothing_to_learn_from(documents):
    for rows in (documents([]), documents(["a b", None])):
        found = language_model.language_scores(rows, F.lit(False)).collect()
        assert all(r["n_known"] == 0 and r["base_score"] == 0 for r in found)


@pytest.fixture
def small_model(monkeypatch):
    monkeypatch.setattr(language_model, "STATES", 3)
    return language_model._from_counts(np.random.default_rng(4).random(3 + 9 + 12), 4)


def paths(model, symbols):
    """Probability of each state path together with the symbols."""
    for path in itertools.product(range(3), repeat=len(symbols)):
        p = model.first[path[0]] * model.emitted[symbols[0], path[0]]
        for a, b, s in zip(path, path[1:], symbols[1:]):
            p *= model.steps[a, b] * model.emitted[s, b]
        yield path, p


def test_likelihood_sums_all_paths(small_model):
    texts = [np.array(t) for t in ([0], [1, 2, 3, 0, 1], [2, 2], [3, 1, 0])]
    exact = [math.log10(sum(p for _, p in paths(small_model, t))) for t in texts]
    assert small_model.log10_likelihoods(texts) == pytest.approx(exact)
    assert len(small_model.log10_likelihoods([])) == 0


def test_expected_counts_sum_all_paths(small_model):
    texts = [np.array(t) for t in ([1, 2, 3, 0], [0, 0, 1], [3])]
    first, steps, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for t in texts:
        total = sum(p for _, p in paths(small_model, t))
        for path, p in paths(small_model, t):
            first[path[0]] += p / total
            np.add.at(steps, (path[:-1], path[1:]), p / total)
            np.add.at(emitted, (t, path), p / total)
    found = small_model.expected_counts(texts, np.ones(3, bool))
    assert found == pytest.approx(np.concatenate([first, steps.ravel(), emitted.ravel()]))


def test_training_raises_the_likelihood(spark):
    rng = np.random.default_rng(6)
    texts = [np.tile(rng.integers(0, 5, 2) + 5 * (i % 2), 90).astype("<u2") for i in range(40)]
    table = spark.createDataFrame([(t.tobytes(),) for t in texts], "symbols binary")
    scores = [language_model.trained(table, 10, n).log10_likelihoods(texts).sum() for n in (0, 1, 4)]
    assert scores[0] < scores[1] < scores[2]
