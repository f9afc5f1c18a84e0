import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm import quality_model, toxicity
from sparkmart.llm.words import WordHashes


@pytest.fixture(scope="module")
def marked(prose):
    """Texts and labels made up for the test: every fourth text holds an insult."""
    texts = [prose(i, 60) + (" you idiot " if i % 4 == 0 else " ") + prose(-i - 1, 60)
             for i in range(200)]
    return texts, [int(i % 4 == 0) for i in range(200)]


def test_toxicity_on_unseen_texts(marked):
    texts, labels = marked
    model = toxicity.fit_texts([t.encode() for t in texts[:120]], np.array(labels[:120]))
    found = model.scores([t.encode() for t in texts[120:]]) >= toxicity.TOXIC
    assert found.tolist() == [bool(x) for x in labels[120:]]


def test_toxicity_of_one_class_and_no_texts():
    for texts, labels in (([b"a b"], [0]), ([], [])):
        scores = toxicity.fit_texts(texts, np.array(labels)).scores([b"", b"a b", b"x"])
        assert ((0 <= scores) & (scores <= 1)).all()


def test_fit_and_score_tables(spark, documents, marked):
    texts, labels = marked
    rows = documents([*texts[:80], None, "", texts[0]] + [(None, texts[1])])
    known = spark.createDataFrame([(i, x, x) for i, x in enumerate(labels[:80])] + [(None, 1, 1), (3, None, None)],
                                  "doc_id long, toxic int, quality int")
    scored = rows.select("doc_id", toxicity.toxicity(toxicity.fit(rows, known)).alias("t"),
                         quality_model.quality(quality_model.fit(rows, known)).alias("q")).collect()
    assert len(scored) == 84
    assert all(0 <= r["t"] <= 1 and 0 <= r["q"] <= 1 for r in scored)
    assert [r["t"] >= 0.5 for r in scored[:80]] == [bool(x) for x in labels[:80]]
    assert toxicity.fit(rows.limit(0), known.limit(0)).bias == 0


def test_pair_products_by_sum_of_squares():
    rng = np.random.default_rng(1)
    model = quality_model.QualityModel(rng.normal(size=quality_model.SIZE),
                                       rng.normal(size=(quality_model.SIZE, 3)))
    text = "Some WORDS, some words; 12 $".encode()
    found, values = quality_model.features(text, 28, WordHashes())
    logit = model.weights[found] @ values + sum(
        model.vectors[a] @ model.vectors[b] * x * y
        for (a, x), (b, y) in itertools.combinations(zip(found, values), 2))
    assert model.scores([text], [28])[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_quality_on_unseen_texts(prose):
    good = [prose(i, 80) for i in range(120)]
    bad = [" | ".join(prose(i, 60).upper().split()) for i in range(200, 320)]
    texts = [t.encode() for pair in zip(good, bad) for t in pair]
    model = quality_model.fit_texts(texts[:160], [None] * 160, [1, 0] * 80)
    assert ((model.scores(texts[160:], [None] * 80) >= quality_model.GOOD) == [True, False] * 40).all()
