"""The transform over envelopes landed as JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.flatten import flatten_envelopes
from sluice.operators.landed import judge_lines, parse_lines
from sluice.operators.recode import output_message, recode
from sluice.operators.validate import keep_where
from sluice.plans import common
from sluice.sources.tables import read_table, spread

ENVELOPE_FILES = "envelope_files"


def transform_lines(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Output messages of landed lines: file_name, line_no, item_index, value."""
    flat = flatten_envelopes(parse_lines(lines), "file_name", "line_no")
    rec = recode(flat, index)
    return rec.select("file_name", "line_no", "item_index", output_message(F.col("record")).alias("value"))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Malformed (non-blank) lines with file, line, reason and raw text."""
    judged = judge_lines(lines)
    return keep_where(judged, ~F.col("status").isin("ok", "blank"),
                      "file_name", "line_no", F.col("status").alias("reason"), "value")


def etl_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output messages of every landed line, newest map."""
    lines = spread(read_table(spark, tables_dir, ENVELOPE_FILES))
    return transform_lines(lines, common.latest_index(spark, tables_dir))


def file_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every landed line: 'blank', 'ok' or the reason it is malformed."""
    lines = spread(read_table(spark, tables_dir, ENVELOPE_FILES))
    return judge_lines(lines).select("file_name", "line_no", "status")


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and an order-aware content fingerprint.

    Each line hashes (line_no, value) with SHA-256; a file's fingerprint is its
    line count and the sums of four 60-bit slices of those hashes.  Equal
    sequences give equal fingerprints, and different ones collide with
    negligible probability.  The sums are a plain distributed aggregation, so no
    file is gathered whole in one task.
    """
    h = F.sha2(F.concat_ws("\n", F.col("line_no").cast("string"), F.col("value")), 256)
    slices = [F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(s).alias(f"s{i}") for i, s in enumerate(slices)])


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Groups of files with identical content: first_file, copies, lines, other_files."""
    groups = file_fingerprints(lines).groupBy("lines", "s0", "s1", "s2", "s3").agg(
        F.min("file_name").alias("first_file"), F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("file_name")).alias("names"))
    dup = groups.where(F.col("copies") > 1)
    return dup.select("first_file", "copies", "lines",
                      F.filter("names", lambda n: n != F.col("first_file")).alias("other_files"))


def landed_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of landed files with identical content under different names."""
    return duplicate_files(read_table(spark, tables_dir, ENVELOPE_FILES))
