"""MinHash sketches and the groups of near copies, against plain Python on texts made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from sluice.llm import minhash_sketches


def made_up_rows() -> list[tuple[int | None, str | None]]:
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two three", "one two three four", "one two three  FOUR"]
    for _ in range(6):  # chains of copies, each a little further from the first
        copy = draw.choices(words, k=draw.randint(60, 200))
        for _ in range(12):
            texts.append(" ".join(copy))
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
    common = draw.choices(words, k=50)  # a passage that makes up half of otherwise different texts
    texts += [" ".join(common + draw.choices(words, k=50)) for _ in range(25)]
    rows = [(i, text) for i, text in enumerate(texts)]
    return [*rows, rows[9], (None, texts[10]), (None, "no other text has these words"), (3, texts[20])]


def shingle_set(text: str | None) -> frozenset[str]:
    words = (text or "").lower().split()
    return frozenset(" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


@pytest.mark.parametrize("crowd, block_texts", [(32, 2048), (2, 2048), (2, 7)])
def test_near_copies_equal_plain_comparison(spark, crowd, block_texts):
    rows = made_up_rows()
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if group[j] < group[i] and a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i], changed = group[j], True
    want = Counter()
    for (doc_id, _), own, g in zip(rows, sets, group, strict=True):
        least = min((i for (i, _), other in zip(rows, group, strict=True) if other == g and i is not None), default=None)
        least = least if own else doc_id
        want[doc_id, len(own), least, doc_id == least] += 1
    docs = spark.createDataFrame([(*row, 5, b"x") for row in rows], "doc_id long, text string, root long, sha binary").repartition(3)
    assert Counter(map(tuple, minhash_sketches.near_copies(docs, crowd=crowd, block_texts=block_texts).collect())) == want


@pytest.mark.parametrize("shared, own", [(1, 0), (4, 1), (400, 50), (50, 50)])
def test_sketches_fill_and_estimate_similarity(shared, own):
    draw = np.random.default_rng(shared)
    agree = []
    for _ in range(50):
        items = draw.integers(0, 1 << 63, shared + 2 * own).astype(np.uint64)
        a, b = minhash_sketches.sketches([items[: shared + own], np.concatenate((items[:shared], items[shared + own :]))])
        assert (a < np.iinfo(np.uint64).max).all()
        agree.append((a == b).mean())
    assert np.mean(agree) == pytest.approx(shared / (shared + 2 * own), abs=0.03)


def test_nothing_to_compare(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_sketches.near_copies(none).count() == 0
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, minhash_sketches.near_copies(empty).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
