import random
import re
from collections import Counter, defaultdict

import pytest

from sparkmart.llm import phrases, queries


def expected(rows, least=10, most=2_000):
    """The contract of the job in plain Python."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(n >= least and 2 * n >= a and phrase in (p[:2], p[1:])
                                        for p, n in f.items() if len(p) == 3):
                continue
            score, k = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right)
                  in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test from few words, with passages that repeat."""
    rng, words = random.Random(5), "a b c d New York é É ÿz x1 of".split()
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    made = [None, "", ".", "...", "a", "a. b", " \t", "One\x0btwo"]
    for _ in range(150):
        parts = rng.choices(words, k=rng.randint(1, 60)) + rng.choices(passages, k=rng.randint(0, 2))
        made.append("".join(p + rng.choice([" ", " ", " ", " ", "\t ", ". ", ",", "\n"]) for p in parts))
    return made + ["same word " * 500]


@pytest.mark.parametrize("counted, most", [(2 << 20, 2_000), (20, 7)])
def test_collocations_equal_plain_counts(documents, monkeypatch, texts, counted, most):
    monkeypatch.setattr(phrases, "COUNTED", counted)
    table = documents(texts)
    rows = phrases.collocations(table, most=most)
    assert sorted(map(tuple, rows.collect())) == expected(
        [(r["lang"], r["text"]) for r in table.collect()], most=most)


def test_job_reads_all_documents_and_empty_tables(spark, documents, monkeypatch, texts):
    table = documents([*enumerate(texts), *enumerate(texts), (None, "no id")])
    monkeypatch.setattr(queries, "read_table", lambda *_: table)
    found = sorted(map(tuple, queries.phrase_collocations(spark, "").collect()))
    assert found == expected([(r["lang"], r["text"]) for r in table.collect()]) and len(found) > 50
    assert phrases.collocations(table.limit(0)).count() == 0


def test_scores_do_not_overflow(spark):
    big = 3_000_000_000_000
    assert spark.sql(f"select 1000000BD * (cast({big} as decimal(15,0)) * {big}) div ({big}BD * {big}BD) as s"
                     ).first()["s"] == 1_000_000
