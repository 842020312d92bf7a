"""The continuous transform: topic in, recoded JSON messages out.

Each micro-batch reads the area map anew and uses its newest version (a
version published mid-run reaches the next batch; past output is never
revised).  The batch is validated once and kept in memory (``persist``) while
two outputs are written from it: the messages, and the rejects table with the
reason and raw bytes of every malformed record.  Both are written per batch id
in overwrite mode, so a batch replayed after a failure replaces its first
attempt: no message is lost or written twice across restarts.  Progress lives
in the checkpoint folder.

The same function runs the batch job: a topic read with
``trigger(availableNow=True)`` and a bounded ``max_files_per_trigger`` /
``max_offsets_per_trigger`` processes all records in bounded micro-batches.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.flatten import flatten_envelopes
from sluice.operators.lookup import country_area_index
from sluice.operators.recode import output_message, recode
from sluice.operators.validate import OK, batch_columns, classify_messages, keep_where
from sluice.sources.area_map import MapLoader, latest_version, require_loadable
from sluice.sources.sinks import MessageSink, write_table_batch
from sluice.sources.tables import spread
from sluice.sources.topic import TopicSource

REJECT_COLUMNS = ["topic", "partition", "offset", "timestamp", "status", "key", "value"]


@dataclass
class StreamPaths:
    """Where one job keeps its checkpoint, output messages and rejects."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def output(self) -> str:
        return os.path.join(self.root, "etldata")

    @property
    def rejects(self) -> str:
        return os.path.join(self.root, "rejects")


def transform_batch(records: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, rejects) of a batch of topic records with the newest version
    of ``versions``.  ``records`` should be persisted by the caller when both
    outputs are written."""
    index = country_area_index(latest_version(require_loadable(versions)))
    flat = flatten_envelopes(records, "partition", "offset")
    messages = recode(flat, index).select(output_message(F.col("record")).alias("value"))
    rejects = keep_where(records, F.col("status") != OK, *REJECT_COLUMNS)
    return messages, rejects


def write_batch(spark: SparkSession, batch: DataFrame, batch_id: int, map_loader: MapLoader,
                sink: MessageSink, rejects_path: str) -> None:
    """Validate, transform and write one micro-batch (the foreachBatch body)."""
    versions = map_loader(spark, batch_id)
    classified = batch_columns(classify_messages(spread(batch))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        messages, rejects = transform_batch(classified, versions)
        sink.write(messages, batch_id)
        write_table_batch(rejects, rejects_path, batch_id)
    finally:
        classified.unpersist()


def start_etl_stream(spark: SparkSession, source: TopicSource, map_loader: MapLoader, sink: MessageSink,
                     rejects_path: str, checkpoint: str, available_now: bool = False,
                     processing_time: str | None = None,
                     prepare=None) -> StreamingQuery:
    """Start the continuous transform.  ``prepare`` optionally rewrites the
    record stream first (for example to drop producer re-sends)."""
    records = source.read_stream(spark)
    if prepare is not None:
        records = prepare(records)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.sparkSession, batch, batch_id, map_loader, sink, rejects_path)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_messages(spark: SparkSession, output: str) -> DataFrame:
    """Output messages written to a folder by the stream, as ``value`` rows."""
    return spark.read.text(output).select("value")
