"""Sessions of producer activity per device key, kept as streaming state.

A session is a burst of records of one key whose consecutive timestamps are at most
``gap`` apart; it ends ``gap`` after its last record.  Time is cut into slots of ``gap``.
Records within a slot are never further apart than that, so a slot's first and last time
and its count say all there is to know.  They are Spark's own streaming aggregation,
combined in each task before the shuffle: a key with a tenth of all records is no burden,
and a late record simply updates its slot.  Slots are joined into sessions on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 1800


def device_slots(records: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """First and last time and count of each key and slot; null keys are left out."""
    keyed = records.where(F.col("key").isNotNull())
    slots = keyed.groupBy(F.col("key").cast("string").alias("key_text"), F.window("timestamp", f"{gap_seconds} seconds"))
    counts = slots.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("records"))
    return counts.select("key_text", F.col("window.start").alias("slot"), "first", "last", "records")


def join_slots(slots: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions from the current slots: key_text, session_start, session_end, records."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    by_time = Window.partitionBy("key_text").orderBy("slot")
    begins = F.coalesce(F.col("first") > F.lag("last").over(by_time) + gap, F.lit(True))
    numbered = slots.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(by_time))
    sessions = numbered.groupBy("key_text", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("last"), F.sum("records").alias("records"))
    return sessions.select("key_text", "session_start", (F.col("last") + gap).alias("session_end"), "records")
