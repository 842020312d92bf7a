"""Periodic runs against plain Python, on texts made up for the test."""

import hashlib
import random

import pytest

from sluice.llm import periodic_runs


def plain_runs(words: list, least_words: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(least_words, 3 * q):
                found.setdefault((i, end + q - i), q)  # the smallest period comes first
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_words(seed: int) -> list[bytes]:
    draw = random.Random(seed)
    words: list[bytes] = []
    for _ in range(draw.randint(0, 5)):
        part = [b"%d" % draw.randint(0, draw.choice([1, 2, 30])) for _ in range(draw.randint(1, 12))]
        words += part * draw.randint(1, 9) + part[: draw.randint(0, len(part))]
    return words


@pytest.mark.parametrize("least_words", [24, 6, 3])
def test_runs_equal_plain_search(least_words):
    many = 0
    for seed in range(400):
        words = made_up_words(seed)
        runs = periodic_runs.runs_of(words, least_words)
        assert runs == plain_runs(words, least_words), words
        many += len(runs) > 1
    assert many > 50


def test_common_prefixes():
    draw = random.Random(4)
    word = [draw.randint(1, 2) for _ in range(60)]
    tree = periodic_runs.SuffixTree(word)
    for i in range(60):
        for j in range(i):
            k = 0
            while i + k < 60 and word[i + k] == word[j + k]:
                k += 1
            assert tree.common(*(periodic_runs.np.array([x]) for x in (i, j))).tolist() == [k]


def test_documents(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000)) + " again and" * 20_000
    texts = [None, "", "one two", "x " * 24, "x " * 23, "é\n日本  a\tb " * 8 + "é", long_text]
    rows = [(i, t, 1, "r") for i, t in enumerate(texts)] + [(3, "x " * 24, 2, ""), (None, "x " * 24, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, runs string").repartition(2)
    found = periodic_runs.run_digests(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("", "x", "one two", "0,24,1\n", "é 日本 a b")}
    assert tuple(by_id[0]) == (0, 0, None, None, None, None, sha[""], sha[""])
    assert by_id[2].collapsed_sha256 == sha["one two"] and by_id[4].n_runs == 0
    assert tuple(by_id[3])[1:] == tuple(by_id[None])[1:] == (1, 0, 24, 1, 24_000, sha["0,24,1\n"], sha["x"])
    assert tuple(by_id[5])[1:6] == (1, 0, 33, 4, 8250) and by_id[5].collapsed_sha256 == sha["é 日本 a b"]
    assert tuple(by_id[6])[1:6] == (1, 30_000, 40_000, 2, 20_000_000)
    assert periodic_runs.run_digests(docs.where("false")).count() == 0
