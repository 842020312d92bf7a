"""Text files read as numbered lines: (file_name, line_no, value).

JSON-lines landing folders and score sheets both need the file and the 1-based
line number of each line.  A line reader that splits files across tasks cannot
number lines without a second pass, so each file is read whole by one task (as
for a compressed file) and split into lines there; landing files are bounded in
size by their producers.  Line feeds end lines; a carriage return before one is
kept in the value, as a line reader would return it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "file_name string, line_no int, value string"


def path_within(root: str, path: Column) -> Column:
    """A file's path within the folder ``root``; other paths stay whole."""
    root = root.removeprefix("file://").rstrip("/") + "/"
    plain = F.regexp_replace(path, "^file:(//)?", "")
    return F.when(F.startswith(plain, F.lit(root)), F.substring(plain, len(root) + 1, 1 << 30)).otherwise(plain)


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of every text file under ``path``; file names are paths within it."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(path, wholetext=True).select(path_within(path, F.col("_metadata.file_path")).alias("file_name"), "value")
    return split_file_lines(files)


def split_file_lines(files: DataFrame) -> DataFrame:
    """(file_name, value=whole text) to one row per line."""
    body = F.col("value")
    # A final line feed ends the last line; it does not start an empty one.
    body = F.when(body.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(body)
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select("file_name", F.posexplode(lines).alias("pos", "value")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )
