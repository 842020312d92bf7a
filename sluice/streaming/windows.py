"""Windowed item counts per area on the recoded stream.

Counts are Spark's stateful streaming aggregation in update mode: each
micro-batch emits the windows it changed, with their running totals, and the
state is checkpointed with the query.  The emitted rows are kept as an update
log (one folder per batch id, overwritten on replay); the current value of a
window is its row from the latest batch, which :func:`latest_updates` reads.

Items of one envelope share its area and record time, so the aggregation runs
over envelopes (``n_items`` each) rather than over exploded items, and an
envelope count needs no distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.flatten import envelope_code
from sluice.operators.lookup import attach_area
from sluice.operators.typed import instant_value
from sluice.operators.validate import ENVELOPE, ITEMS, VALID, keep_where, parse_envelopes
from sluice.sources.sinks import write_table_batch

BATCH = "batch"


def envelope_areas(records: DataFrame, index: DataFrame, *keep) -> DataFrame:
    """Valid envelopes with items: ``keep``, n_items and area_code (from ``index``)."""
    parsed = parse_envelopes(records)
    per_record = keep_where(parsed, F.col(VALID) & (F.size(ITEMS) > 0), *keep,
                            envelope_code().alias("country_code"), F.size(ITEMS).alias("n_items"))
    return attach_area(per_record, "country_code", index)


def hourly_area_counts(records: DataFrame, index: DataFrame, late_bound: str | None = None) -> DataFrame:
    """Items and envelopes per one-hour window of record time and area.

    Without ``late_bound`` no record is ever too late and window state is
    kept for the life of the query; with it, windows older than the watermark
    are finalized and their state dropped.
    """
    rows = envelope_areas(records, index, "timestamp")
    if late_bound:
        rows = rows.withWatermark("timestamp", late_bound)
    agg = rows.groupBy(F.window("timestamp", "1 hour"), "area_code").agg(
        F.sum("n_items").cast("long").alias("items"), F.count(F.lit(1)).alias("envelopes"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "area_code", "items", "envelopes")


def event_time_area_counts(records: DataFrame, index: DataFrame, lateness: str = "1 hour",
                           width: str = "10 minutes", disorder: str | None = None) -> DataFrame:
    """Items and envelopes per ``width`` window of the envelope's eventTime and area.

    An event is dropped if it is more than ``lateness`` behind its own record's
    timestamp, so what is late doesn't depend on how the input was cut into batches.
    Events as far ahead of their record have a wrong clock and are dropped too; with
    ``disorder`` they would end all windows up to their time.

    Without ``disorder`` records may come in any order, as from files, and window state is
    kept for the life of the query.  For a source known to be in time order, ``disorder``
    is how far records may still arrive out of order: windows older than ``lateness`` and
    ``disorder`` are finalized and their state dropped.
    """
    parsed = parse_envelopes(records)
    event_time = instant_value(F.col(ENVELOPE)["eventTime"])
    bound = F.expr(f"INTERVAL {lateness}")
    on_time = event_time.between(F.col("timestamp") - bound, F.col("timestamp") + bound)
    per_record = keep_where(parsed, F.col(VALID) & (F.size(ITEMS) > 0) & F.coalesce(on_time, F.lit(False)),
                            event_time.alias("event_time"), envelope_code().alias("country_code"),
                            F.size(ITEMS).alias("n_items"))
    rows = attach_area(per_record, "country_code", index)
    if disorder:
        rows = rows.withWatermark("event_time", f"{lateness} {disorder}")
    agg = rows.groupBy(F.window("event_time", width), "area_code").agg(
        F.sum("n_items").cast("long").alias("items"), F.count(F.lit(1)).alias("envelopes"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "area_code", "items", "envelopes")


def start_update_log(updates: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Run an update-mode aggregation, logging each batch's changed rows."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_table_batch(batch, path, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of an update log: per ``keys``, the row of the latest batch."""
    log = spark.read.parquet(path)
    latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(BATCH)))
    return log.withColumn("_n", latest).where(F.col("_n") == 1).drop("_n", BATCH)
