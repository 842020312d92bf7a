"""Reports on producer devices and the areas that their items go to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import utc_day
from sluice.operators.device_overlap import area_overlaps, summarise_days, summary_table
from sluice.operators.session_areas import split_sessions
from sluice.plans import common
from sluice.streaming.workdir import new_run_dir


def session_area_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device sessions that a change of the area map cut through."""
    return split_sessions(common.parsed_topic(spark, tables_dir), common.area_versions(spark, tables_dir))


def area_device_overlap_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many devices any two areas share, over all days of the topic."""
    records = common.topic(spark, tables_dir)
    table = summary_table(spark, new_run_dir(spark, "device-summaries"))
    first, last = records.select(F.min(utc_day("timestamp")), F.max(utc_day("timestamp"))).first()
    if first is not None:
        summarise_days(records, common.latest_index(spark, tables_dir), first, last, table)
    return area_overlaps(table)
