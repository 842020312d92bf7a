"""Jobs that keep stored tables up to date, each run in a new folder of the shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.backfill import correct_messages, publish_messages, published_table
from sluice.operators.items_table import load_day, read_items
from sluice.plans import common
from sluice.streaming.workdir import new_run_dir


def items_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items by message id, after all days of the topic were loaded one by one."""
    path = new_run_dir(spark, "items_table")
    records, index = common.topic(spark, tables_dir), common.latest_index(spark, tables_dir)
    for (day,) in records.select(F.to_date("timestamp")).distinct().orderBy(F.to_date("timestamp")).collect():
        load_day(records, index, day, path)
    return read_items(spark, path)


def etl_map_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published messages whose area the newest map changes, as they are written anew."""
    path, versions = new_run_dir(spark, "published"), common.area_versions(spark, tables_dir)
    table = published_table(spark, f"{path}/messages")
    publish_messages(common.parsed_topic(spark, tables_dir), versions, table)
    return correct_messages(table, versions, f"{path}/corrected")
