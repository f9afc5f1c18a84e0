import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkmart.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_sequences(documents, prose, vocabulary):
    texts = [None, "", "a", "  two\n\n blanks ", "日本 語 🙂 é", "<|endoftext|> x", prose(1, 900), prose(2, 5000),
             *(prose(i, 20 * i) for i in range(60)), prose(1, 900)]
    pieces = packing.packed(packing.token_pieces(documents(texts), vocabulary), 2).collect()
    known, joined, sequences = Tokenizer.from_file(vocabulary), {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and p["start"] == len(joined.setdefault(p["doc_id"], []))
        joined[p["doc_id"]] += ids
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert joined == {i: known.encode(t or "", add_special_tokens=False).ids + [packing.END]
                      for i, t in enumerate(texts)}
    assert all(p["doc_tokens"] == len(joined[p["doc_id"]]) for p in pieces)
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= packing.WINDOW


def test_little_padding():
    lengths = np.random.default_rng(1).integers(1, 1025, 5_000)
    sequence, _ = packing.pack_lengths(lengths)
    filled = np.bincount(sequence, lengths)
    assert filled.min() > 0 and filled.max() <= 1024
    assert (1024 - filled).sum() < 0.01 * lengths.sum()


@pytest.mark.parametrize("lengths", [[], [1], [1024], [600, 600, 600], [1, 1, 1]])
def test_few_pieces(lengths):
    sequence, offset = packing.pack_lengths(np.array(lengths, np.int64))
    assert len(set(zip(sequence.tolist(), offset.tolist()))) == len(lengths)


def test_no_documents(documents, vocabulary):
    assert packing.packed(packing.token_pieces(documents([]), vocabulary), 1).count() == 0


def test_ids_stay_exact_beside_missing_ones(documents, vocabulary):
    rows = documents([(2 ** 60 + 1, "a b"), (None, "c"), (None, None)])
    found = packing.packed(packing.token_pieces(rows, vocabulary), 1).select("doc_id", "offset").collect()
    assert {r["doc_id"] for r in found} == {2 ** 60 + 1, None}
    assert len({r["offset"] for r in found}) == 3


def test_shards_follow_the_size_of_texts(documents, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 1_000)
    assert packing.shard_count(documents([None, ""])) == packing.shard_count(documents([])) == 1
    assert packing.shard_count(documents(["é" * 1_000, "b" * 1_500])) == 4


def test_least_squares_beats_every_set_of_columns():
    rng = np.random.default_rng(2)
    for _ in range(20):
        matrix, target = rng.random((5, 6)), rng.random(5)
        found = packing.non_negative_least_squares(matrix, target)
        best = np.linalg.norm(target)
        for count in range(1, 7):
            for columns in itertools.combinations(range(6), count):
                part = np.linalg.lstsq(matrix[:, columns], target, rcond=None)[0]
                if (part >= 0).all():
                    best = min(best, np.linalg.norm(matrix[:, columns] @ part - target))
        assert (found >= 0).all()
        assert np.linalg.norm(matrix @ found - target) == pytest.approx(best, abs=1e-5)
