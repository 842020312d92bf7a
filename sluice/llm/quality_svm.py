"""Quality classifier: naive Bayes features in a support vector machine.

A text is described by which n-grams it has, not how often.  Each n-gram's indicator is
scaled by the log-ratio of its counts in good and in bad training texts, and a linear
model is fitted to the scaled indicators under hinge loss by dual coordinate descent.
The margin becomes a probability by a logistic curve fitted to the training texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import id_remainder, sample_texts
from sluice.sources.tables import read_table

#: Labelled texts to learn from: of each class, and in all.
TEXTS_PER_CLASS = 1000
TEXTS = 2000
TABLE_BITS = 18
#: Added to each class's counts before taking the ratio.
SMOOTHING = 1.0
#: Upper bound of a text's dual variable: higher fits the training texts closer.
PENALTY = 1.0
PASSES = 20
#: Texts of at least this score are good.
THRESHOLD = 0.3
#: Longest n-grams: of bytes, of a text's shape, and of one word repeated.
BYTE_GRAMS, SHAPE_GRAMS, REPEATS = 3, 5, 8
PIECE = 1 << 20


def _shapes() -> np.ndarray:
    """Byte to shape: a letter's case, 0 for digits, a space for white space, others themselves."""
    shapes = np.arange(256, dtype=np.uint8)
    for first, last, shape in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0"), ("\t", "\r", " "), ("\x80", "\xff", "a")):
        shapes[ord(first) : ord(last) + 1] = ord(shape)
    return shapes


SHAPES = _shapes()


def _mark(seen: np.ndarray, data: np.ndarray, longest: int, kind: int) -> None:
    """Mark the slots of the 1- to ``longest``-grams of ``data``."""
    for start in range(0, len(data), PIECE):  # pieces overlap, so no n-gram is missed
        piece = data[start : start + PIECE + longest - 1]
        codes = piece.astype(np.uint64)
        for n in range(1, longest + 1):
            if n > 1:
                codes = codes[:-1] * np.uint64(256) + piece[n - 1 :]
            mixed = (codes * np.uint64(16) + np.uint64(kind + n)) * np.uint64(0x9E3779B97F4A7C15)
            seen[(mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True


def ngram_slots(text: str | None) -> np.ndarray:
    """Sorted table slots of the text's distinct n-grams.

    There are n-grams of its bytes, of its shape (where a run of one kind of character
    counts as one), and of one word repeated, whichever word it is.
    """
    seen = np.zeros(1 << TABLE_BITS, bool)
    data = np.frombuffer((text or "").encode(), np.uint8)
    _mark(seen, data, BYTE_GRAMS, 0)
    shape = SHAPES[data]
    _mark(seen, shape[np.append(True, shape[1:] != shape[:-1])] if len(shape) else shape, SHAPE_GRAMS, 8)
    words = (text or "").split()
    run = np.fromiter(map(str.__eq__, words, words[1:]), bool, max(0, len(words) - 1))
    for n in range(REPEATS):
        seen[n] = run.any()
        run = run[1:] & run[:-1]
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    """Weights of the n-gram indicators, with the log-ratios multiplied in, and the logistic curve."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum() / np.sqrt(max(1, len(slots))) + self.bias)

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngram_slots(text)) + self.shift, -50, 50))))


def fit(rows: list[tuple[str, int]], seed: int = 7) -> QualityModel:
    """Learn from (text, 0 or 1) rows.  With one class only, every text gets its share."""
    rows = sorted(rows)
    good = np.array([label == 1 for _, label in rows], bool)
    if not rows or good.all() or not good.any():
        share = (good.sum() + 1) / (len(rows) + 2)
        return QualityModel(np.zeros(1 << TABLE_BITS), 0.0, 1.0, float(np.log(share / (1 - share))))
    texts = [ngram_slots(text) for text, _ in rows]
    counts = np.full((2, 1 << TABLE_BITS), SMOOTHING)
    for slots, label in zip(texts, good.astype(int), strict=True):
        counts[label, slots] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    sign = np.where(good, 1.0, -1.0)
    most = PENALTY * len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))  # both classes weigh the same
    values = [ratio[slots] / np.sqrt(max(1, len(slots))) for slots in texts]
    norms = [float(v @ v) + 1 for v in values]
    weights, bias, dual = np.zeros(1 << TABLE_BITS), 0.0, np.zeros(len(rows))
    draw = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in draw.permutation(len(rows)):
            slack = sign[i] * (values[i] @ weights[texts[i]] + bias) - 1
            step = min(max(dual[i] - slack / norms[i], 0.0), most[i]) - dual[i]
            if step:
                dual[i] += step
                weights[texts[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
    model = QualityModel(weights * ratio, bias, 1.0, 0.0)
    margins = np.array([model.margin(slots) for slots in texts])
    curve = np.array([1.0, 0.0])
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    truth = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):  # Newton's steps of a logistic regression on the margin
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        bend = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        curve += np.clip(np.linalg.solve(bend, inputs.T @ (truth - p) - 1e-3 * curve), -2, 2)
    model.slope, model.shift = map(float, curve)
    return model


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of labelled documents whose crc32(doc_id) mod 5 is not 0."""
    usable = labels.where(F.col("quality").isin(0, 1) & (id_remainder(F.col("doc_id"), 5) != 0))
    return fit([tuple(row) for row in sample_texts(docs, usable.select("doc_id", F.col("quality").alias("label")), TEXTS_PER_CLASS, TEXTS)])


def scorer(model: QualityModel) -> Callable:
    """A column function from texts to scores."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(text) for text in texts], dtype="float64")

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 if good).

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; other columns are
    ignored.  Null and empty texts get a score too.  A null id counts as held out.  Labels
    other than 0 and 1 aren't learned from; of an id with several labels one is used.
    """
    score = scorer(learn(docs, labels))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(True))
    rows = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
