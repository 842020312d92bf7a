"""Streaming recode with the map version in force at each record's time.

Each micro-batch reads all map versions afresh, so a version published while the
job runs is used from the next batch on, without a restart.  Every record is
recoded with the version whose ``taken_at`` is the latest not after the record's
timestamp; re-sent records are recoded by their own timestamps.  Output rows
carry the version used; they are written per batch id (overwrite) under the run
folder, so replays do not duplicate them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.asof import assign_version
from sluice.operators.flatten import flatten_envelopes
from sluice.operators.lookup import country_area_index
from sluice.operators.recode import output_message, recode
from sluice.operators.validate import OK, batch_columns, classify_messages, keep_where
from sluice.sources.area_map import MapLoader, require_loadable
from sluice.sources.sinks import write_table_batch
from sluice.sources.topic import TopicSource
from sluice.streaming.etl import REJECT_COLUMNS


def recode_as_of(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Output messages of parsed records, each with the version in force at its
    timestamp: partition, offset, item_index, snapshot_id, value."""
    versions = require_loadable(versions)
    flat = flatten_envelopes(records, "partition", "offset", "timestamp")
    dated = assign_version(flat, "timestamp", versions)
    rec = recode(dated, country_area_index(versions), keys=("snapshot_id",))
    return rec.select("partition", "offset", "item_index", "snapshot_id",
                      output_message(F.col("record")).alias("value"))


def start_asof_stream(spark: SparkSession, source: TopicSource, map_loader: MapLoader, output: str,
                      rejects_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the as-of recode; output rows are Parquet under ``output``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        versions = map_loader(batch.sparkSession, batch_id)
        classified = batch_columns(classify_messages(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_table_batch(recode_as_of(classified, versions), output, batch_id)
            write_table_batch(keep_where(classified, F.col("status") != OK, *REJECT_COLUMNS), rejects_path, batch_id)
        finally:
            classified.unpersist()

    writer = source.read_stream(spark).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
