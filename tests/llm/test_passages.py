"""Removal of repeated passages against a search through all strings of their length."""

import random
from collections import Counter

import numpy as np
import pytest

from starling.llm import passages


def plain_removal(texts, length):
    """For each text the bytes left, the number removed and the number of removed runs."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(gone), runs))
    return out


def copied_texts(draw, n):
    """Texts that share passages, copies, texts that repeat themselves, and odd ones."""
    def fresh(size):
        return "".join(draw.choices("abcdé \n", k=size))

    shared = [fresh(draw.choice([15, 40, 90])) for _ in range(6)]
    texts = ["".join([fresh(draw.randrange(40)), draw.choice(shared), fresh(draw.randrange(40))]) for _ in range(n)]
    return [*texts, *texts[:3], shared[0] * 3, "a" * 200, "ab" * 90, "", None, "a" * 19, "b" * 20, "\0" * 30]


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "crowded_bytes": 600}])
def test_removal_equals_plain_search(spark, limits):
    texts = copied_texts(random.Random(5), 80)
    rows = spark.createDataFrame([(i, t, 0, 1) for i, t in enumerate(texts)], "id long, text string, one int, n_removed int")
    found = passages.drop_repeated_passages(rows, length=20, core=7, **limits)
    assert found.columns == ["id", "text", "one", "kept", "n_removed", "n_spans"]
    got = {r["id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts, 20)


def test_no_texts(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "text string")).collect() == []


def test_told_apart_equals_comparison():
    draw = np.random.default_rng(2)
    for length in (3, 8, 20):
        text = np.tile(draw.integers(0, 3, 70), 4).astype(np.uint8)
        text[draw.integers(0, len(text), 5)] = 9
        order = passages.suffix_order(text, length)
        around = np.concatenate([text, text])
        begins = [around[i : i + length].tobytes() for i in order]
        assert begins == sorted(begins)
        assert passages.told_apart(text, order, length).tolist() == [True, *(a != b for a, b in zip(begins, begins[1:], strict=False))]


def test_slices_of_a_long_text_cover_it(monkeypatch):
    monkeypatch.setattr(passages, "SLICE", 50)
    data = np.random.default_rng(1).integers(97, 100, 333).astype(np.uint8)
    starts, counts = map(np.concatenate, list(zip(*passages.pieces_of(data, 20, 7), strict=True))[1:])
    assert starts[0] == 0 and (starts[1:] == (starts + counts)[:-1]).all() and starts[-1] + counts[-1] == 333 - 19


def test_order_of_texts_too_long_for_packed_ranks_is_the_same(monkeypatch):
    text = np.tile(np.random.default_rng(4).integers(0, 3, 90), 3).astype(np.uint8)
    text[[7, 120]] = 9
    order = passages.suffix_order(text, 20)
    monkeypatch.setattr(passages, "WORD_BITS", 8)
    around = np.concatenate([text, text])
    begins = [[around[i : i + 20].tobytes() for i in found] for found in (order, passages.suffix_order(text, 20))]
    assert begins[0] == begins[1] == sorted(begins[0])
