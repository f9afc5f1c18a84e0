import itertools
import re

import numpy as np
import pytest

from sparkmart.llm import near_duplicates
from sparkmart.llm.components import connected_components


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def grouped(texts, size, percent):
    """Smallest place linked to each text, by comparing all pairs."""
    sets, roots = [shingles(t, size) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if r == high else r for r in roots]
    return roots


def edited(text, every, word):
    return " ".join(word if i % every == every - 1 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def texts(prose):
    """Families of copies made up for the test, with edits that leave some below the threshold."""
    found = [None, "", " ", "one", "ONE", "one two", "one two three four", "a b c d e f g", "a b c d e f g h"]
    for family in range(6):
        text = prose(family, 120)
        found += [text, text.upper().lower(), *(edited(text, n, f"w{n}") for n in (30, 45, 60, 61, 90, 119))]
    return found + [prose(99, 2000), prose(99, 2000) + " end"]


@pytest.mark.parametrize("size, percent, block, blocks", [(4, 85, 4_000, 40), (5, 80, 3, 40), (4, 85, 5, 1)])
def test_groups_equal_all_pairs(documents, texts, monkeypatch, size, percent, block, blocks):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    monkeypatch.setattr(near_duplicates, "MOST_BLOCKS", blocks)
    rows = near_duplicates.near_duplicate_groups(documents(texts), size, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(grouped(texts, size, percent)))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {
        i: len(shingles(t, size)) for i, t in enumerate(texts)}


def test_repeated_rows_missing_ids_and_empty_tables(documents):
    rows = documents([(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, None)])
    found = near_duplicates.near_duplicate_groups(rows).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (1, 1), (2, 1), (None, 1), (None, None)]
    assert near_duplicates.near_duplicate_groups(rows.limit(0)).count() == 0


def test_texts_that_share_an_id(documents, prose):
    one, other = prose(1, 80), prose(2, 80)
    rows = documents([(1, one), (2, f"{one} end"), (3, one), (3, other), (4, f"{other} end"), (5, prose(3, 80))])
    found = near_duplicates.near_duplicate_groups(rows).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (3, 3), (4, 3), (5, 5)]
    rows = documents([(1, one), (1, other), (2, f"{one} end"), (3, f"{other} end")])
    found = near_duplicates.near_duplicate_groups(rows).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_search_finds_all_groups():
    rng = np.random.default_rng(3)
    bases = [rng.integers(0, 2 ** 60, 60, np.uint64) for _ in range(5)]
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.05, 0.2]),
                               rng.integers(0, 2 ** 60, 60, np.uint64), bases[i % 5])) for i in range(120)]
    for sides in (np.zeros(120), np.arange(120) % 2):
        roots = list(range(120))
        for a, b in itertools.combinations(range(120), 2):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if (sides.any() == 0 or sides[a] != sides[b]) and \
                    100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((roots[a], roots[b]))
                roots = [low if r == high else r for r in roots]
        groups = near_duplicates.Groups(120)
        links = near_duplicates.joining_links(sets, sides, 85)
        assert all(groups.join(a, b) for a, b in links)
        assert [groups.root(i) for i in range(120)] == roots


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 4), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert {r["node"]: r["root"] for r in found} == expected and len(found) == len(expected)
