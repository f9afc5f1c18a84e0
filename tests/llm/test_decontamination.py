import random

import pytest
from pyspark.sql import functions as F

from sparkmart.llm import decontamination


def edits(pattern, text):
    """Fewest edits to turn the pattern into a part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        after = [i]
        for j, b in enumerate(text, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (a != b)))
        row = after
    return min(row)


def test_edit_distance_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(300):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (90, 120))
        assert decontamination.edit_distance(pattern, text) == edits(pattern, text)
    assert decontamination.edit_distance("abc", "") == 3


@pytest.fixture(scope="module")
def items(prose):
    return {7: prose(700, 15), 8: prose(800, 70), 9: "short"}


def leaks(documents, spark, texts, items):
    table = spark.createDataFrame([*items.items(), (None, "x"), (10, None)], "item_id long, text string")
    rows = documents(texts)
    found = []
    for block in decontamination.passage_blocks(table):
        found += rows.select("doc_id", F.explode(decontamination.leaked_items(block)).alias("l")).select(
            "doc_id", "l.*").collect()
    return sorted((r["doc_id"], r["item_id"], r["distance"]) for r in found)


@pytest.mark.parametrize("block", [5_000, 1])
def test_exact_edited_and_clean_texts(spark, documents, prose, items, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
    one, many = items[7], items[8]
    changed = one[:20] + "#" + one[20:40] + one[42:]
    texts = [None, "", prose(1, 400), f"{prose(2, 90)} {one} {prose(3, 90)}", one.upper().replace(" ", ",\n "),
             f"{prose(4, 20)} {changed}", " ".join(many.split()[20:50]), "short", f"{many} {one} {many}"]
    found = leaks(documents, spark, texts, items)
    assert [(d, i) for d, i, _ in found] == [(3, 7), (4, 7), (5, 7), (6, 8), (7, 9), (8, 7), (8, 8)]
    assert {d for d, _, distance in found if distance} == {5}


def test_every_copy_within_the_budget_is_found(prose):
    passage = decontamination.passages(1, prose(5, 14).replace("ó", "o").encode())[0]
    searcher, rng = decontamination.Searcher([passage]), random.Random(8)
    for _ in range(200):
        text = list(passage.text)
        for _ in range(passage.budget):
            place = rng.randrange(len(text))
            text[place] = rng.choice(["", "x", text[place] + "y"])
        assert searcher.leaks(f"before {''.join(text)} after".encode())


def test_copies_that_lack_words_at_their_ends(prose):
    for count, start, end in ((23, 2, 21), (23, 4, 23), (35, 2, 33)):
        item = prose(count, count)
        searcher = decontamination.Searcher(decontamination.passages(1, item.encode()))
        assert searcher.leaks(" ".join(item.split()[start:end]).encode())


def test_short_items_and_items_without_an_id(prose):
    items = [(1, b"What is 2+2?"), (None, b"Who am I?"), (None, prose(6, 20).encode())]
    searcher = decontamination.Searcher([p for i in items for p in decontamination.passages(*i)])
    assert [r["item_id"] for r in searcher.leaks(b"so what is 2 2, and who am i")] == [None, 1]
    assert searcher.leaks(b"what is 2 22 and who am it") == []
    assert [r["item_id"] for r in searcher.leaks(items[2][1])] == [None]


def test_no_benchmark(spark, documents):
    assert leaks(documents, spark, ["a", None], {}) == []
