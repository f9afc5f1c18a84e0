import hashlib

import numpy as np
import pytest

from sparkmart.llm import fingerprints, queries


def similarity(a, b, size=5):
    """Exact share of common word sequences."""
    def sequences(text):
        words = text.lower().split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}
    one, other = sequences(a), sequences(b)
    return len(one & other) / len(one | other)


def estimated(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.fingerprint("a").alias("x"), fingerprints.fingerprint("b").alias("y"))
    return rows.select("a", "b", fingerprints.likeness(rows.x, rows.y).alias("near")).collect()


def test_likeness_estimates_the_similarity_of_word_sequences(spark, prose):
    pairs = []
    for seed in range(60):
        words = prose(seed, 40 + 20 * seed).split()
        kept = len(words) * (seed % 10) // 10
        pairs.append((" ".join(words), " ".join(words[:kept]) + " " + prose(1000 + seed, len(words) - kept)))
    errors = [r["near"] - similarity(r["a"], r["b"]) for r in estimated(spark, pairs)]
    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.02


def test_short_empty_and_long_texts(spark, prose, monkeypatch):
    pairs = [("", None), ("a", ""), (" \n", ""), ("one two", "ONE\t two "), ("one", "two"), ("é à", "É À")]
    assert [r["near"] for r in estimated(spark, pairs)] == [1.0, 0.0, 1.0, 1.0, pytest.approx(0, abs=0.15),
                                                            pytest.approx(0, abs=0.15)]
    text = (prose(1, 3000) + " " + "w" * 900 + " " + prose(2, 10)).encode()
    whole = fingerprints.Fingerprints().of(text)
    monkeypatch.setattr(fingerprints, "SEGMENT", 100)
    assert fingerprints.Fingerprints().of(text) == whole


def test_every_row_gets_the_next_one(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE", 5)
    ids = [3 * i - 40 for i in range(50)] + [2 ** 60 + 1, 2 ** 60, None, None]
    rows = spark.createDataFrame([(i, "x", None if i is None else -i) for i in ids],
                                 "number long, row string, copy long")
    found = {r["number"]: r["next"] for r in fingerprints.with_next(rows, "number").collect()}
    known = sorted((i for i in ids if i is not None), reverse=True)
    assert {a: n and (n["number"], n["copy"]) for a, n in found.items()} == {
        None: None, **{a: (b, -b) for a, b in zip(known, known[1:] + known[:1])}}
    assert fingerprints.with_next(rows, "number").count() == len(ids)
    assert fingerprints.with_next(rows.limit(0), "number").count() == 0


def test_edited_documents(documents, spark, monkeypatch, prose):
    texts = [prose(i, 30 + i) for i in range(12)] + [None, "", "é", "añb", prose(3, 33), prose(3, 33)]
    table = documents([*((7 * i % 19, t) for i, t in enumerate(texts)), (None, "no id")])
    monkeypatch.setattr(queries, "read_table", lambda *_: table)
    found = {r["doc_id"]: r for r in queries.fingerprinted_documents(spark, "").collect()}
    known = sorted(((7 * i % 19, t or "") for i, t in enumerate(texts)), reverse=True)
    for (doc_id, text), (_, after) in zip(known, known[1:] + known[:1]):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        row = found[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_next"] == pytest.approx(similarity(text, after), abs=0.2)
        assert row["near_edited"] == pytest.approx(similarity(text, edited), abs=0.2)
    prints = {}
    for doc_id, text in known:
        assert prints.setdefault(text, found[doc_id]["fingerprint"]) == found[doc_id]["fingerprint"]
    assert found[None]["near_next"] is None and len(found) == len(texts) + 1
