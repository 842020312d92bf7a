"""Load landed files without loss or doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.flatten import flatten_envelopes
from sluice.operators.recode import output_message, recode
from sluice.operators.spanning import join_messages, line_kinds, split_messages
from sluice.operators.validate import OK, classify_messages, keep_where
from sluice.plans import common
from sluice.plans.files import ENVELOPE_FILES, duplicate_files
from sluice.sources.tables import read_table, spread
from sluice.streaming.workdir import new_run_dir


def load_landed(lines: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """Transform landed ``lines`` (file_name, line_no, value) and write the results to ``path``.

    Of files with equal content only the first is read.  Lines that spell a message together
    are joined.  Three tables are written: ``output`` has the output messages as JSON lines with
    their places, ``rejects`` the malformed lines and messages with file, lines and reason, and
    ``lines`` the judged lines that both are made from.  Returns the output messages:
    file_name, line_no, last_line_no, item_index, value.
    """
    spark = lines.sparkSession
    copies = duplicate_files(lines).select(F.explode("other_files").alias("file_name"))
    fresh = lines.join(copies, "file_name", "left_anti")
    line_kinds(spread(fresh)).write.parquet(f"{path}/lines")
    kinds = spark.read.parquet(f"{path}/lines")
    join_messages(kinds).write.parquet(f"{path}/long_messages")
    found = split_messages(kinds, spark.read.parquet(f"{path}/long_messages"))
    judged = classify_messages(spread(found), "text", binary=False)
    reason = F.when(F.col("is_message"), F.col("status")).otherwise("bad_json")
    keep_where(judged, reason != OK, "file_name", "line_no", "last_line_no", reason.alias("reason"),
               F.col("text").alias("value")).write.parquet(f"{path}/rejects")
    flat = recode(flatten_envelopes(judged, "file_name", "line_no", "last_line_no"), index)
    output = flat.select("file_name", "line_no", "last_line_no", "item_index", output_message(F.col("record")).alias("value"))
    output.write.json(f"{path}/output")
    return spark.read.schema(output.schema).json(f"{path}/output")


def etl_landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output messages of all landed files, each file's content once, newest map."""
    lines = read_table(spark, tables_dir, ENVELOPE_FILES)
    return load_landed(lines, common.latest_index(spark, tables_dir), new_run_dir(spark, "landing_load"))
