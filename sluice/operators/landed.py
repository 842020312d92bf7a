"""Envelopes landed as JSON-lines files: line cleanup and judgement.

Each line is one message.  A byte-order mark at the start of line 1 and one
trailing carriage return are removed; lines holding only white space are skipped
(neither output nor rejects).  Every other line is judged on its own by the
message rules, so a pretty-printed envelope spread over lines is malformed line
by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import is_blank, strip_line_ends
from sluice.operators.validate import classify_messages, parse_envelopes

CLEAN = "_line"


def clean_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value) plus the cleaned text and an ``is_blank`` flag."""
    text = strip_line_ends(F.col("value"), drop_bom=F.col("line_no") == 1)
    return lines.withColumn(CLEAN, text).withColumn("is_blank", is_blank(F.col(CLEAN)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines parsed as envelopes (see ``parse_envelopes``)."""
    return parse_envelopes(clean_lines(lines), CLEAN, binary=False)


def judge_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines with ``status``: 'blank' or a message status."""
    judged = classify_messages(clean_lines(lines), CLEAN, binary=False)
    return judged.withColumn("status", F.when(F.col("is_blank"), "blank").otherwise(F.col("status")))
