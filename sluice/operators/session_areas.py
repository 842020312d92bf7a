"""Device sessions whose items of one country went to different areas.

A session is a burst of one key's records with at most ``GAP_SECONDS`` between neighbours.
Records are first summed by key, half-hour slot, country and area.  Records of a slot are
always in one session, so sessions are joined from these sums: a busy key sends no more
rows to a task than it has slots, countries and areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.asof import assign_version
from sluice.operators.flatten import envelope_code
from sluice.operators.lookup import attach_area, country_area_index
from sluice.operators.validate import ITEMS, VALID
from sluice.streaming.sessions import GAP_SECONDS


def split_sessions(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    """key, session_start, country_code, area_code, items, first_time and last_time of every
    session and country whose items have two or more areas (null counts as one).

    ``parsed`` has topic records as ``parse_envelopes`` gives them; each item has the area of
    the map in force at its record's time.  Every record with a key extends its session.
    """
    n_items = F.coalesce(F.when(F.col(VALID), F.size(ITEMS)), F.lit(0))
    records = parsed.where(F.col("key").isNotNull()).select(
        "key", "timestamp", F.when(F.col(VALID), envelope_code()).alias("country_code"), n_items.alias("n"))
    dated = assign_version(records, "timestamp", versions)
    placed = attach_area(dated, "country_code", country_area_index(versions), keys=("snapshot_id",))
    slot = F.window("timestamp", f"{GAP_SECONDS} seconds")
    sums = placed.groupBy("key", slot, "country_code", "area_code", (F.col("n") > 0).alias("has_items")).agg(
        F.sum("n").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))

    by_time = Window.partitionBy("key").orderBy("first")
    reached = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + F.make_dt_interval(secs=F.lit(GAP_SECONDS)), F.lit(True))
    numbered = sums.withColumn("begins", begins)
    numbered = numbered.withColumn("session_start", F.max(F.when(F.col("begins"), F.col("first"))).over(
        by_time.rowsBetween(Window.unboundedPreceding, 0)))
    areas = numbered.where("has_items").groupBy("key", "session_start", "country_code", "area_code").agg(
        F.sum("n").alias("items"), F.min("first").alias("first_time"), F.max("last").alias("last_time"))
    n_areas = F.count("*").over(Window.partitionBy("key", "session_start", "country_code"))
    return areas.withColumn("n_areas", n_areas).where("n_areas > 1").drop("n_areas")
