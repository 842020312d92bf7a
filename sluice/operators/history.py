"""The country-to-area map kept as a history table with validity intervals.

Each row is a run: a code, its chosen area, the first and last version of a
maximal stretch of consecutive versions giving it that area, ``valid_from`` (the
first version's taken_at) and ``valid_to`` (taken_at of the version that ended
the run; null while it is open).  A version replaces the previous one whole, so
a code missing from a version ends its run there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.lookup import country_area_index
from sluice.sources.parted import complete_folders

HISTORY_SCHEMA = ("code string, area_code string, valid_from timestamp, valid_to timestamp, "
                  "first_snapshot_id bigint, last_snapshot_id bigint")


def version_order(versions: DataFrame) -> DataFrame:
    """snapshot_id, taken_at (smallest if rows differ) and ordinal (1-based rank
    by snapshot_id) of each version; the version table is small."""
    v = versions.groupBy("snapshot_id").agg(F.min("taken_at").alias("taken_at"))
    return v.withColumn("ordinal", F.row_number().over(Window.orderBy("snapshot_id")))


def build_history(versions: DataFrame) -> DataFrame:
    """The whole history from all versions at once (gaps and islands)."""
    order = version_order(versions)
    idx = country_area_index(versions).select("snapshot_id", "code", "area_code").join(order, "snapshot_id")
    # Consecutive ordinals with the same (code, area) share ordinal - row_number.
    run_key = F.col("ordinal") - F.row_number().over(Window.partitionBy("code", "area_code").orderBy("ordinal"))
    runs = idx.withColumn("run", run_key).groupBy("code", "area_code", "run").agg(
        F.min("ordinal").alias("first_ord"), F.max("ordinal").alias("last_ord"))
    first = order.select(F.col("ordinal").alias("first_ord"), F.col("snapshot_id").alias("first_snapshot_id"),
                         F.col("taken_at").alias("valid_from"))
    last = order.select(F.col("ordinal").alias("last_ord"), F.col("snapshot_id").alias("last_snapshot_id"))
    ender = order.select((F.col("ordinal") - 1).alias("last_ord"), F.col("taken_at").alias("valid_to"))
    return (runs.join(first, "first_ord").join(last, "last_ord").join(ender, "last_ord", "left")
            .select("code", "area_code", "valid_from", "valid_to", "first_snapshot_id", "last_snapshot_id"))


def merge_version(history: DataFrame, version_rows: DataFrame) -> DataFrame:
    """Merge one new version (its area_snapshots rows) into ``history``.

    Open runs whose code keeps its area are extended; open runs whose code moved
    or vanished are closed at the new version's taken_at; codes without an open
    run of their area open a new run.  Closed runs are kept as they are.
    Merging a version whose snapshot_id is not newer than the history's newest
    returns the history unchanged, so re-applying a version is harmless.
    """
    sid = version_rows.select(F.max("snapshot_id")).scalar()
    at = version_rows.select(F.min("taken_at")).scalar()
    seen = history.select(F.max("last_snapshot_id")).scalar()
    applies = F.coalesce(seen < sid, F.lit(True))
    idx = country_area_index(version_rows).select("code", F.col("area_code").alias("new_area")).where(applies)

    closed = history.where(F.col("valid_to").isNotNull())
    open_runs = history.where(F.col("valid_to").isNull())
    matched = open_runs.join(idx, "code", "full")
    keep_open = F.col("area_code").isNotNull() & (F.col("area_code") == F.col("new_area"))

    extended = matched.where(applies & keep_open).select(
        "code", "area_code", "valid_from", "valid_to", "first_snapshot_id",
        sid.alias("last_snapshot_id"))
    ended = matched.where(F.col("area_code").isNotNull() & ~F.coalesce(keep_open, F.lit(False))).select(
        "code", "area_code", "valid_from",
        F.when(applies, at).otherwise(F.col("valid_to")).alias("valid_to"),
        "first_snapshot_id", "last_snapshot_id")
    opened = matched.where(applies & F.col("new_area").isNotNull() & ~F.coalesce(keep_open, F.lit(False))).select(
        "code", F.col("new_area").alias("area_code"), at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), sid.alias("first_snapshot_id"),
        sid.alias("last_snapshot_id"))
    return closed.unionByName(extended).unionByName(ended).unionByName(opened)


def merge_versions(versions: DataFrame, path: str) -> DataFrame:
    """Merge every version of ``versions`` into the history table under ``path``.

    The table keeps a folder for each merged version and reads the newest.  A folder counts
    once Spark has finished writing it, so a merge that fails is done again by the next run,
    and a version merged before changes nothing.  There are a few versions, each with one row
    per area.
    """
    spark = versions.sparkSession
    merged = {name.partition("=")[2].partition("-")[0]: name for name in complete_folders(spark, path)}
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for (snapshot_id,) in versions.select("snapshot_id").distinct().orderBy("snapshot_id").collect():
        folder = merged.get(str(snapshot_id))
        if folder is None:
            folder = f"merged={snapshot_id}-{uuid.uuid4().hex}"
            merge_version(history, versions.where(F.col("snapshot_id") == snapshot_id)).coalesce(1).write.parquet(f"{path}/{folder}")
        history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}/{folder}")
    return history
