"""Language identification of each word by a linear-chain conditional random field.

Code-switched text changes language between words, so every word gets a label of its own.
A word speaks for its languages through affixes, letter n-grams and a learned lexicon;
learned transitions tie neighbours together; forward-backward turns both into each word's
probabilities.  A document's language is the one with the highest mean probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import id_remainder, portions, sample_texts
from sluice.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Labelled texts to learn from: of each language, and in all.
TEXTS_PER_LANGUAGE = 100
TEXTS = 3000
#: Words of one sequence, and of the stretches that training sequences are spliced from.
SEQUENCE = 64
STRETCH = 16
#: Sequences are filled up to the next of these lengths.
WIDTHS = (4, 16, SEQUENCE)
TABLE_BITS = 16
#: Bytes that a word may have; longer runs of letters, as in scripts without spaces, are several words.
REACH = 16
#: A word is in the lexicon if the training texts have it this often.
LEXICON_COUNT = 3
STEPS = 30
RATE = 0.15
KNOWN_WORDS = 200_000
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """All runs of letters in lower case, cut into pieces of at most ``REACH`` bytes."""
    words = WORD.findall((text or "").lower())
    short = REACH // 4  # so many characters always fit
    if not any(len(word) > short for word in words):
        return words
    return [piece for word in words for piece in ((word,) if len(word) <= short or len(word.encode()) <= REACH else pieces(word))]


def pieces(word: str) -> list[str]:
    found, start, size = [], 0, 0
    for i, letter in enumerate(word):
        width = len(letter.encode())
        if size + width > REACH:
            found.append(word[start:i])
            start, size = i, 0
        size += width
    return [*found, word[start:]]


def word_features(words: list[str]) -> np.ndarray:
    """Table slots of each word's features; slot 0 stands for none.

    The columns are the whole word (its lexicon entry), prefixes and suffixes of one to
    four bytes, and its 2- and 3-grams.  A word has at most ``REACH`` bytes.
    """
    raw = [w.encode() for w in words]
    n = len(raw)
    first = np.array(raw, f"S{REACH}").view(np.uint8).reshape(n, REACH).astype(np.uint64)
    tail = b"".join([b[-4:].rjust(4, b"\0") for b in raw])
    last = np.frombuffer(tail, np.uint8).reshape(n, 4).astype(np.uint64)
    length = np.fromiter(map(len, raw), np.uint64, n)
    columns: list[np.ndarray] = []

    def add(codes: np.ndarray, kind: int, present: np.ndarray | bool = True) -> None:
        mixed = (codes * np.uint64(8) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        slots = (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
        columns.append(np.where(present, np.maximum(slots, 1), 0).reshape(n, -1))

    powers = np.uint64(0x100000001B3) ** np.arange(REACH, dtype=np.uint64)
    add((first * powers).sum(axis=1) * np.uint64(31) + (last * powers[:4]).sum(axis=1) + length, 0)
    head = end = np.zeros(n, np.uint64)
    for i in range(4):
        head = head * np.uint64(256) + first[:, i]
        end = end * np.uint64(256) + last[:, 3 - i]
        add(head, 1, length > i)
        add(end, 2, length > i)
    pairs = first[:, :-1] * np.uint64(256) + first[:, 1:]
    add(pairs, 3, first[:, 1:] != 0)
    add(pairs[:, :-1] * np.uint64(256) + first[:, 2:], 4, first[:, 2:] != 0)
    return np.concatenate(columns, axis=1)


def summed(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Each word's scores: the sum of its features' weights."""
    scores = np.zeros((len(slots), weights.shape[1]), weights.dtype)
    for column in slots.T:
        scores += weights.take(column, axis=0)
    return scores


def forward_backward(
    emission: np.ndarray, transition: np.ndarray, with_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of each word and, if asked, of neighbouring labels summed over all places.

    ``emission`` holds scores (words, sequences, labels), the first word of all sequences
    first; a word of score -inf throughout is padding.  Every step is scaled, so long
    sequences don't underflow.
    """
    padding = np.isneginf(emission[..., :1])
    best = emission.max(axis=2, keepdims=True)
    own = np.exp(np.where(padding, 0, emission) - np.where(padding, 0, best))
    step = np.exp(transition - transition.max()).astype(own.dtype)
    ahead, back = np.empty_like(own), np.ones_like(own)
    ones = np.ones((own.shape[2], 1), own.dtype)  # a product with it is the quickest sum over labels
    ahead[0] = own[0] / (own[0] @ ones)
    for t in range(1, len(own)):
        now = (ahead[t - 1] @ step) * own[t]
        ahead[t] = now / (now @ ones)
    for t in range(len(own) - 2, -1, -1):
        now = (back[t + 1] * own[t + 1]) @ step.T
        back[t] = np.where(padding[t + 1], 1, now / (now @ ones))  # nothing follows the last word
    both = ahead * back
    both /= both @ ones
    if not with_pairs:
        return both, None
    after = back[1:] * own[1:]
    total = ((ahead[:-1] @ step) * after) @ ones
    weighted = np.where(padding[1:], 0, ahead[:-1] / total)
    n_labels = own.shape[2]
    return both, (weighted.reshape(-1, n_labels).T @ after.reshape(-1, n_labels)) * step


@dataclass
class LanguageModel:
    """Feature weights (slots, labels) and transition scores (labels, labels)."""

    labels: list[str]
    weights: np.ndarray
    transition: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def emissions(self, words: list[str]) -> np.ndarray:
        """Scores of each word's labels; those of words seen lately are kept."""
        distinct = set(words)
        new = [w for w in distinct if w not in self.known]
        if self.scores is None or len(self.known) + len(new) > len(self.scores):
            self.known, new = {}, list(distinct)
            self.scores = np.empty((max(KNOWN_WORDS, len(new)), len(self.labels)), self.weights.dtype)
        for i in range(0, len(new), 4096):
            some, at = new[i : i + 4096], len(self.known)
            self.scores[at : at + len(some)] = summed(self.weights, word_features(some))
            self.known.update(zip(some, range(at, at + len(some)), strict=True))
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def word_chances(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Label probabilities of each word; no sequence reaches from one text into another."""
        parts = -(-counts // SEQUENCE)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(np.cumsum(counts) - counts, parts) + number * SEQUENCE
        lengths = np.minimum(np.repeat(counts, parts) - number * SEQUENCE, SEQUENCE)
        found, least = np.empty(scores.shape), 0
        for width in WIDTHS:
            own = (lengths > least) & (lengths <= width)
            least = width
            if own.any():
                places = np.arange(width)[:, None]
                inside = places < lengths[own]
                at = np.where(inside, starts[own] + places, 0)
                chance, _ = forward_backward(np.where(inside[..., None], scores[at], -np.inf), self.transition)
                found[at[inside]] = chance[inside]
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and mean probability of each text; ``und`` and 0 without letters."""
        languages, scores = [], []
        for start, end in portions(len(text or "") for text in texts):
            words = [words_of(text) for text in texts[start:end]]
            counts = np.array([len(w) for w in words])
            flat = list(chain.from_iterable(words))
            sums = np.zeros((len(words), len(self.labels)))
            if flat and self.labels:
                chance = self.word_chances(self.emissions(flat), counts)
                sums[counts > 0] = np.add.reduceat(chance, (np.cumsum(counts) - counts)[counts > 0], axis=0)
            for n, mean in zip(counts, sums / np.maximum(counts, 1)[:, None], strict=True):
                languages.append(self.labels[int(mean.argmax())] if n and self.labels else UNKNOWN)
                scores.append(float(min(1.0, mean.max())) if n and self.labels else 0.0)
        return languages, scores


def in_sequences(scores: np.ndarray) -> np.ndarray:
    """Scores of consecutive words as (words, sequences, labels), the last sequence padded."""
    rows = -(-len(scores) // SEQUENCE) * SEQUENCE
    grid = np.full((rows, scores.shape[1]), -np.inf, scores.dtype)
    grid[: len(scores)] = scores
    return np.ascontiguousarray(grid.reshape(-1, SEQUENCE, scores.shape[1]).transpose(1, 0, 2))


def fit(rows: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Learn from (text, language) rows by gradient ascent on the labels' likelihood.

    Training sequences are spliced from short stretches of texts in all languages, so the
    transitions learn how likely a switch is against staying.
    """
    labels = sorted({label for _, label in rows})
    size = 1 << TABLE_BITS
    draw = np.random.default_rng(seed)
    stretches = []
    for text, label in sorted(rows):
        words = words_of(text)
        for start in range(0, len(words), STRETCH):
            stretches.append((words[start : start + STRETCH], labels.index(label)))
    if not stretches:
        return LanguageModel([], np.zeros((size, 0)), np.zeros((0, 0)))
    words, gold = [], []
    for i in draw.permutation(len(stretches)):
        for _ in range(int(draw.integers(1, 4))):  # one to three stretches of a text in a row
            words += stretches[i][0]
            gold += [stretches[i][1]] * len(stretches[i][0])
    names, place = np.unique(np.array(words), return_inverse=True)
    slots = word_features(names.tolist())
    slots[:, 0] = np.where(np.bincount(place) >= LEXICON_COUNT, slots[:, 0], 0)
    n_labels, target = len(labels), np.array(gold)
    truth = np.eye(n_labels)[target]
    inside = np.arange(1, len(target)) % SEQUENCE > 0
    seen_pairs = np.zeros((n_labels, n_labels))
    np.add.at(seen_pairs, (target[:-1][inside], target[1:][inside]), 1)

    weights, transition = np.zeros((size, n_labels), np.float32), np.zeros((n_labels, n_labels))
    past = [np.full_like(weights, 1e-8), np.full_like(transition, 1e-8)]
    for _ in range(STEPS):
        chance, pairs = forward_backward(in_sequences(summed(weights, slots)[place]), transition, with_pairs=True)
        wrong = truth - chance.transpose(1, 0, 2).reshape(-1, n_labels)[: len(target)]
        ascent = np.empty_like(weights)
        for k in range(n_labels):
            for_word = np.bincount(place, wrong[:, k], len(names))
            ascent[:, k] = np.bincount(slots.ravel(), np.repeat(for_word, slots.shape[1]), size)
        ascent[0] = 0
        for value, slope, squares in ((weights, ascent - 0.1 * weights, past[0]), (transition, seen_pairs - pairs - transition, past[1])):
            squares += slope**2
            value += RATE * slope / np.sqrt(squares)
    return LanguageModel(labels, weights, transition)


def learn(docs: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the documents whose crc32(doc_id) mod 4 is not 2."""
    labels = docs.where(id_remainder(F.col("doc_id"), 4) != 2).select("doc_id", F.col("lang").alias("label"))
    return fit([tuple(row) for row in sample_texts(docs, labels, TEXTS_PER_LANGUAGE, TEXTS)])


def predictor(model: LanguageModel) -> Callable:
    """A column function from texts to struct(lang_pred, score)."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return predict


def identify(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    ``docs`` needs doc_id, text and lang; lang is only learned from, and only in rows that
    are not held out.  A null id counts as held out.  A null text or one without letters
    gets ``und`` and score 0, and so does everything if no row has a language to learn.  Every
    text is judged whole and by itself, so repeated rows agree; an empty table gives no rows.
    """
    predict = predictor(learn(docs))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(True))
    rows = docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return rows.select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents, with all columns, in which one language has at least ``least_score``.

    If no row has a language to learn, none can be told apart, and every document with
    letters stays.
    """
    model = learn(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("doc"), predictor(model)("text").alias("found"))
    return rows.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)).select("doc.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify(read_table(spark, tables_dir, "documents"))
