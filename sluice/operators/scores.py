"""Whitespace-separated score sheets: tokenizing and classifying lines.

Each line loses a leading byte-order mark and one trailing carriage return, then
splits on runs of spaces and tabs (leading and trailing ones ignored).  Lines
with no tokens are blanks; lines whose tokens are exactly the column names are
headers (the first line and any repeat).  Other lines load when they have six
tokens and tokens 1, 3 and 6 are ASCII digits; tokens are kept as written.
Everything else is rejected with a reason: ``token_count`` or ``not_integer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import strip_line_ends

HEADER = ["class", "name", "age", "gender", "subject", "score"]
CORE_SUBJECTS = ["chinese", "math", "english"]

_DIGITS = "\\A[0-9]+\\z"


def classify_lines(lines: DataFrame, header: list[str] = HEADER) -> DataFrame:
    """Add ``tokens`` and ``kind`` (blank, header, loaded, rejected) and
    ``reason`` (for rejected lines) to (file_name, line_no, value) rows.  ``header``
    gives the column names, in the sheets' own language."""
    clean = strip_line_ends(F.col("value"))
    tokens = F.regexp_extract_all(clean, F.lit("[^ \\t]+"), 0)
    staged = lines.withColumn("tokens", tokens)
    t = F.col("tokens")
    numeric = F.forall(F.array(*[F.get(t, F.lit(i)) for i in (0, 2, 5)]), lambda x: F.regexp_like(x, F.lit(_DIGITS)))
    six = F.size(t) == 6
    kind = (
        F.when(F.size(t) == 0, "blank")
        .when(t == F.array(*[F.lit(h) for h in header]), "header")
        .when(six & numeric, "loaded")
        .otherwise("rejected")
    )
    reason = F.when(kind == "rejected", F.when(~six, "token_count").otherwise("not_integer"))
    return staged.withColumn("kind", kind).withColumn("reason", reason)


def typed_scores(classified: DataFrame) -> DataFrame:
    """Loaded lines as file_name, line_no, class_id, name, age, gender, subject, score."""
    t = F.col("tokens")
    loaded = classified.where(F.col("kind") == "loaded")
    return loaded.select(
        "file_name", "line_no",
        t[0].try_cast("int").alias("class_id"), t[1].alias("name"), t[2].try_cast("int").alias("age"),
        t[3].alias("gender"), t[4].alias("subject"), t[5].try_cast("int").alias("score"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines: file_name, line_no, value (raw), reason."""
    return classified.where(F.col("kind") == "rejected").select("file_name", "line_no", "value", "reason")


def pivot_students(scores: DataFrame) -> DataFrame:
    """One row per (class_id, name): smallest age and gender, and the highest
    score of each core subject (null when none)."""
    best = {s: F.max(F.when(F.col("subject") == s, F.col("score"))).alias(s) for s in CORE_SUBJECTS}
    return scores.groupBy("class_id", "name").agg(
        F.min("age").alias("age"), F.min("gender").alias("gender"), *best.values())
