"""As-of lookup of the map version in force at a record's time.

The version in force at time t is the one with the largest ``taken_at`` not after
t.  Spark has no as-of join, and a range join against all versions compares every
record with every version.  Instead the versions are laid out per UTC day: for
each day from the first version to the last, the version in force when the day
starts and the versions taken during the day (sorted).  Records join that table
on their day (an equi-join), and pick the last version of the day not after
their time, else the day's starting version.  Records after the last version's
day take the last version; records before the first version get null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def version_days(versions: DataFrame) -> DataFrame:
    """Per UTC day covered by the versions: day, carry_id (in force at the day's
    start, or null), changes (array of (taken_at, snapshot_id) taken that day)."""
    v = versions.select("snapshot_id", "taken_at").distinct()
    taken = v.groupBy(F.to_date("taken_at").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("taken_at", "snapshot_id"))).alias("changes"))
    span = v.agg(F.min(F.to_date("taken_at")).alias("first"), F.max(F.to_date("taken_at")).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # The version in force when a day starts is the last one taken on an earlier
    # day; the window runs over the day table, which is small.
    last_of_day = taken.select("day", F.try_element_at("changes", F.lit(-1))["snapshot_id"].alias("last_id"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    laid = days.join(taken, "day", "left").join(last_of_day, "day", "left")
    return laid.select(
        "day",
        F.last("last_id", ignorenulls=True).over(running).alias("carry_id"),
        F.coalesce("changes", F.array().cast("array<struct<taken_at:timestamp,snapshot_id:bigint>>")).alias(
            "changes"),
    )


def assign_version(records: DataFrame, ts: str, versions: DataFrame, out: str = "snapshot_id") -> DataFrame:
    """Add ``out``: the snapshot_id of the version in force at ``records[ts]``."""
    days = version_days(versions).withColumnRenamed("day", "_v_day")
    newest = versions.select(F.max_by("snapshot_id", "taken_at")).scalar()
    last_day = versions.select(F.max(F.to_date("taken_at"))).scalar()
    joined = records.join(days, F.to_date(F.col(ts)) == F.col("_v_day"), "left")
    same_day = F.try_element_at(F.filter("changes", lambda c: c["taken_at"] <= F.col(ts)), F.lit(-1))["snapshot_id"]
    chosen = (
        F.when(F.to_date(F.col(ts)) > last_day, newest)
        .otherwise(F.coalesce(same_day, F.col("carry_id")))
    )
    return joined.withColumn(out, chosen).drop("_v_day", "carry_id", "changes")
