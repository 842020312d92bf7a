"""Phrase mining against plain Python, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from sluice.llm import phrases


def made_up_texts() -> list[tuple[str | None, str | None]]:
    draw = random.Random(3)
    words = ["The", "the", "of", "é", "日本", "x-1", "a\x1cb", *("".join(draw.choices("abc", k=3)) for _ in range(12))]
    gaps, fixed = [" ", " ", "  ", "\t", ". ", "\n", "!"], "one two Three four five six"
    rows = [("en", None), ("en", ""), (None, fixed), (None, fixed), ("en", " .\n"), ("zz", "alone")]
    for i in range(120):
        parts = [w + draw.choice(gaps) for w in draw.choices(words, k=draw.randint(1, 60))]
        parts.insert(draw.randint(0, len(parts)), fixed + draw.choice(gaps))
        rows.append((draw.choice(["en", "en", "fr", None]), "".join(parts) + "the of the of the of" * (i % 2)))
    return [*rows, rows[7], rows[7]]


def best_phrases(rows: list, least: int, best: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = set()
    for lang, own in counts.items():
        n = sum(f for phrase, f in own.items() if len(phrase) == 1)
        some = {p: f for p, f in own.items() if len(p) > 1 and f >= least}
        inside = {p[i:j] for p in some for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] == some[p]}
        scored = []
        for p, a in some.items():
            if p not in inside:
                score, cut = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


@pytest.mark.parametrize("budget", [1_000_000, 40])  # the second makes many groups and splits frequent prefixes
@pytest.mark.parametrize("best", [2000, 5])
def test_phrases_equal_plain_counts(spark, budget, best):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n long, phrase string").repartition(3)
    found = phrases.collocations(docs, least=8, best=best, budget=budget)
    want = best_phrases(rows, 8, best)
    assert len(want) > 10 and set(map(tuple, found.collect())) == want


def test_phrases_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None), ("en", "a b a b")], "lang string, text string")).count() == 0
