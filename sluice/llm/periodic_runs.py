"""Stretches of text that repeat themselves periodically, and texts with the repeats taken out.

A run is a stretch of words with smallest period q (words q apart are identical) that can't be
extended.  Its first turns contain a Lyndon word of length q, for one of two opposite orders
of the words.  So every run is found from a candidate: the longest Lyndon word that begins at
some place.  How far the candidate's period holds to the right is the common prefix of two
suffixes, which is their lowest common ancestor in the text's suffix tree; the tree of the
reversed text tells how far it holds to the left.

Trees are only needed where runs can be.  In a run of 24 words and three turns every eight
words in a row occur again, so other parts of a text are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
TURNS = 3
MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive numbers, with common prefixes in constant time."""

    def __init__(self, word: list[int]) -> None:
        self.word = word = [*word, 0]  # the end is unique and smallest
        n = len(word)
        self.first, self.last, self.children = first, last, children = [0], [0], [{}]
        link = [0]
        node = edge = length = waiting = 0
        for i, symbol in enumerate(word):
            waiting += 1
            open_link = 0
            while waiting:
                if not length:
                    edge = i
                child = children[node].get(word[edge])
                if child is not None:
                    size = last[child] - first[child]
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    branch = first[child] + length
                    if word[branch] == symbol:
                        link[open_link] = node if open_link else 0
                        length += 1
                        break
                    parent = len(first)
                    children[node][word[edge]] = parent
                    children.append({word[branch]: child, symbol: parent + 1})
                    first += [first[child], i]
                    last += [branch, n]
                    first[child] = branch
                    link += [0, 0]
                    children.append({})
                    link[open_link] = parent if open_link else 0
                    open_link = parent
                else:
                    children[node][symbol] = len(first)
                    first.append(i)
                    last.append(n)
                    link.append(0)
                    children.append({})
                    link[open_link] = node if open_link else 0
                    open_link = 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        order, depths = self.tour()
        self.rank = np.empty(n, np.int64)
        self.rank[order] = np.arange(n)
        self.lowest = [np.array(depths, np.int64)]  # between neighbouring leaves, then for 2, 4, 8 ... of them
        while (width := 1 << len(self.lowest)) <= n:
            below = self.lowest[-1]
            self.lowest.append(np.minimum(below[: n - width + 1], below[width // 2 : n - width // 2 + 1]))

    def tour(self, opposite: bool = False) -> tuple[list[int], list[int]]:
        """Suffixes in order, and the lowest depth that an Euler tour reaches before each leaf.

        ``opposite`` turns the order of the numbers around; the end stays smallest.
        """
        n, order, depths, low = len(self.word), [], [], 0
        first, last, children = self.first, self.last, self.children
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            low = min(low, depth)
            depth += last[node] - first[node]
            if below := children[node]:
                symbols = sorted(below, reverse=not opposite)
                if opposite and 0 in below:
                    symbols = [*symbols[1:], 0]
                stack += [(below[symbol], depth) for symbol in symbols]
            else:
                order.append(n - depth)
                depths.append(low)
                low = n
        return order, depths

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes of suffixes a and b (different ones)."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.lowest[k][low[own]], self.lowest[k][high[own] - (1 << int(k)) + 1])
        return found


def lyndon_lengths(rank: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each place: up to the next smaller suffix."""
    after = list(range(1, len(rank) + 1))
    for i in range(len(rank) - 2, -1, -1):
        at, own = i + 1, rank[i]
        while rank[at] > own:
            at = after[at]
        after[i] = at
    return [at - i for i, at in enumerate(after[:-1])]


def runs_of_part(words: list[bytes], least_words: int, turns: int) -> np.ndarray:
    """All runs (start, length, period) of some words, by start and period."""
    codes: dict[bytes, int] = {}
    numbers = [codes.setdefault(word, len(codes) + 1) for word in words]
    n, ahead, back = len(numbers), SuffixTree(numbers), SuffixTree(numbers[::-1])
    other = np.empty(n + 1, np.int64)
    other[ahead.tour(opposite=True)[0]] = np.arange(n + 1)
    periods = np.array([lyndon_lengths(rank.tolist()) for rank in (ahead.rank, other)]).ravel()
    starts = np.tile(np.arange(n), 2)
    after = ahead.common(starts, starts + periods)
    before = np.where(starts > 0, back.common(n - starts, np.maximum(n - starts - periods, 0)), 0)
    found = np.stack([starts - before, before + periods + after, periods], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least_words, turns * periods)], axis=0)


def runs_of(words: list[bytes], least_words: int = LEAST_WORDS, turns: int = TURNS) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of at least ``least_words`` words and ``turns`` (3 or more) periods."""
    if len(words) < least_words:
        return []
    width = max(1, least_words // 3)  # so many words in a row occur again wherever a run is
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        grams = (grams ^ grams >> np.uint64(32)) * MIX + hashes[k : k + len(grams)]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(words) + 1, np.int64)
    twice = order[np.append(same, False) | np.append(False, same)]
    np.add.at(again, twice, 1)
    np.add.at(again, twice + width, -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(again)[:-1] > 0, [0])).astype(np.int8)))
    found = []
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= least_words:
            own = runs_of_part(words[start:end], least_words, turns)
            found += [(start + a, length, period) for a, length, period in own.tolist()]
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those that a run holds after its first turn."""
    if runs:
        gone = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            gone[start + period] += 1
            gone[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()]
    return b" ".join(words)


def most_turns(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the greatest length in periods; of equal ones that with the smallest start, then period."""
    best = None
    for run in runs:  # in order of start and period
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, turns: int = TURNS) -> DataFrame:
    """One row per document: doc_id, runs (by start and period), longest and collapsed.

    A run is a struct of start (a word's number from 0), length and period.  ``longest`` is the
    run with most turns, null without runs, and ``collapsed`` the text's words, joined by one
    space, without what runs hold after their first turn.  Words are what ASCII white space
    separates; a null text has none.  ``docs`` needs doc_id and text; other columns are ignored.
    Every row is judged by itself, so null and repeated ids do no harm, and an empty table gives
    an empty result.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def spelt(run: tuple[int, int, int] | None) -> dict | None:
        return run and dict(zip(("start", "length", "period"), run, strict=True))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, longest, left = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                runs = runs_of(words, least_words, turns)
                every.append([spelt(run) for run in runs])
                longest.append(spelt(most_turns(runs)))
                left.append(collapse(words, runs).decode())
            columns = [batch.column(0), pa.array(every, pa.list_(run_type)), pa.array(longest, run_type), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "longest", "collapsed"])

    kind, run = docs.schema["doc_id"].dataType.simpleString(), "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<{run}>, longest {run}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of every document as numbers and digests of fixed size."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "")
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
