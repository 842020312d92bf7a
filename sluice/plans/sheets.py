"""Load score sheets from text files into a typed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.scores import classify_lines, rejected_lines, typed_scores
from sluice.sources.lines import read_lines

SHEET_HEADER = ["班级", "姓名", "年龄", "性别", "科目", "成绩"]


def load_score_sheets(spark: SparkSession, folder: str, output: str, header: list[str] = SHEET_HEADER) -> DataFrame:
    """Load every text file under ``folder``; ``header`` gives the six column names that the sheets use.

    Writes the tables ``scores`` (one row per loaded line) and ``rejects`` (file, line, text
    and reason) to the folder ``output``, and returns ``scores`` as read from there.
    """
    lines = classify_lines(read_lines(spark, folder), header)
    scores = os.path.join(output, "scores")
    typed_scores(lines).write.parquet(scores)
    rejected_lines(lines).write.parquet(os.path.join(output, "rejects"))
    return spark.read.parquet(scores)
