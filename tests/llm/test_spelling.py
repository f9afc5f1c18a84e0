import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sparkmart.llm import queries, spelling

ALPHABET = "abcéÿ"


def edits(word):
    """All words one edit away, over the letters that the tests use."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in ALPHABET)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in ALPHABET)


def expected(counts, times):
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = {w for w in edits(word) if w in counts and w != word}
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    found = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        found[word] = (word, form, root, counts[word], len(near[word]), counts[form] if form else None)
    return found


@pytest.mark.parametrize("size, per_slice", [(1, 7), (3, 40), (6, 1_000), (7, 25)])
def test_variants_equal_brute_force(spark, monkeypatch, size, per_slice):
    rng = np.random.default_rng(size)
    words = {"".join(rng.choice(list(ALPHABET[:2 + i % 4]), size + rng.integers(0, 3))) for i in range(500)}
    counts = {w: int(10 ** rng.uniform(0, 4)) for w in words} | {"a" * 80: 3, "a" * 79 + "b": 40, "a" * 81: 40}
    monkeypatch.setattr(spelling, "SLICE", per_slice)
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), 3)
    assert {r["word"]: tuple(r) for r in rows.collect()} == expected(counts, 3)


def test_words_of_documents(documents, spark, monkeypatch):
    texts = [None, "", "Houses-HOUSES houses2houses", "Éclairs éclairs x" * 3, "ab " * 50, "garden7gardens gardens",
             *("some longer Sentences with plainly repeated words".split() * 40)]
    table = documents([*enumerate(texts), (None, "Gardens gardens"), (6, "Sentences")])
    counts = Counter()
    for doc_id, text in [*enumerate(texts), ("", "Gardens gardens"), (6, "Sentences")]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            if code % 31 == 0:
                run = run[:code % len(run)] + run[code % len(run) + 1:]
            counts[run] += len(run) >= 7
    monkeypatch.setattr(spelling, "COUNTED", 3)
    monkeypatch.setattr(queries, "read_table", lambda *_: table)
    found = {r["word"]: r["n"] for r in queries.spelling_groups(spark, "").collect()}
    assert found == {w: n for w, n in counts.items() if n >= 2} and "xÉclairs" in found
    assert spelling.spelling_variants(spelling.word_counts(table.limit(0))).count() == 0
