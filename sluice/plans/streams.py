"""The streaming jobs run over the topic tables until all records are consumed.

Each function starts its job with ``trigger(availableNow=True)`` in a new run
folder under the session's checkpoint folder, waits for it to finish and reads
back what it wrote, so the result can be compared with the batch queries.  In
production the same ``start_*`` functions run with a processing-time trigger
against a live topic (``TopicSource(fmt="kafka")``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.lookup import country_area_index
from sluice.sources.area_map import file_map_loader, latest_version
from sluice.sources.sinks import MessageSink
from sluice.sources.tables import read_table, table_path
from sluice.sources.topic import TopicSource
from sluice.streaming import windows
from sluice.streaming.asof import start_asof_stream
from sluice.streaming.dedup import drop_resent
from sluice.streaming.etl import StreamPaths, read_messages, start_etl_stream
from sluice.streaming.sessions import device_slots, join_slots
from sluice.streaming.workdir import new_run_dir

TOPIC = "topic_messages"
AREA_MAP = "area_snapshots"


def _source(tables_dir: str) -> TopicSource:
    return TopicSource(fmt="parquet", path=table_path(tables_dir, TOPIC))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_etl_stream(spark: SparkSession, tables_dir: str, dedup: bool = False) -> DataFrame:
    paths = StreamPaths(new_run_dir(spark, "etl_stream"))
    loader = file_map_loader(table_path(tables_dir, AREA_MAP))
    _run(start_etl_stream(spark, _source(tables_dir), loader, MessageSink(fmt="text", path=paths.output),
                          paths.rejects, paths.checkpoint, available_now=True,
                          prepare=drop_resent if dedup else None))
    return read_messages(spark, paths.output)


def etl_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output messages of the continuous job run over the whole topic."""
    return run_etl_stream(spark, tables_dir)


def etl_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output messages of the continuous job with producer re-sends dropped first."""
    return run_etl_stream(spark, tables_dir, dedup=True)


def etl_stream_snapshot_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output messages recoded with the map version in force at each record's time."""
    root = new_run_dir(spark, "etl_stream_asof")
    out, rejects, ck = (os.path.join(root, p) for p in ("output", "rejects", "checkpoint"))
    loader = file_map_loader(table_path(tables_dir, AREA_MAP))
    _run(start_asof_stream(spark, _source(tables_dir), loader, out, rejects, ck, available_now=True))
    return spark.read.parquet(out).select("partition", "offset", "item_index", "snapshot_id", "value")


def dedup_resent_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic stream with producer re-sends dropped (tombstones all kept)."""
    root = new_run_dir(spark, "dedup_resent")
    out, ck = os.path.join(root, "output"), os.path.join(root, "checkpoint")
    kept = drop_resent(_source(tables_dir).read_stream(spark)).select(
        "partition", "offset", "key", "value", "timestamp")
    _run(kept.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    return spark.read.parquet(out)


def area_counts_tumbling_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly item and envelope counts per area, kept by the stream."""
    root = new_run_dir(spark, "area_counts_hourly")
    log, ck = os.path.join(root, "updates"), os.path.join(root, "checkpoint")
    index = country_area_index(latest_version(read_table(spark, tables_dir, AREA_MAP)))
    counts = windows.hourly_area_counts(_source(tables_dir).read_stream(spark), index)
    _run(windows.start_update_log(counts, log, ck, available_now=True))
    return windows.latest_updates(spark, log, ["window_start", "area_code"])


def event_time_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute item counts per area by envelope eventTime, without events over
    an hour behind their record's time."""
    root = new_run_dir(spark, "event_time_windows")
    log, ck = os.path.join(root, "updates"), os.path.join(root, "checkpoint")
    index = country_area_index(latest_version(read_table(spark, tables_dir, AREA_MAP)))
    counts = windows.event_time_area_counts(_source(tables_dir).read_stream(spark), index)
    _run(windows.start_update_log(counts, log, ck, available_now=True))
    return windows.latest_updates(spark, log, ["window_start", "area_code"])


def device_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of producer activity per device key (30 minutes of silence
    end a session)."""
    root = new_run_dir(spark, "device_sessions")
    log, ck = os.path.join(root, "updates"), os.path.join(root, "checkpoint")
    slots = device_slots(_source(tables_dir).read_stream(spark))
    _run(windows.start_update_log(slots, log, ck, available_now=True))
    return join_slots(windows.latest_updates(spark, log, ["key_text", "slot"]))
