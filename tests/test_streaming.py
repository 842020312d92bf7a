"""Streaming jobs: equal to batch, restart without loss or duplicates, map refresh."""

import json
import os
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from sluice.operators.history import build_history, merge_version, merge_versions
from sluice.plans import topic
from sluice.sources.area_map import file_map_loader
from sluice.sources.sinks import MessageSink
from sluice.sources.topic import TopicSource
from sluice.streaming.dedup import drop_resent
from sluice.streaming.etl import StreamPaths, read_messages, start_etl_stream
from sluice.streaming.sessions import device_slots, join_slots
from sluice.streaming.windows import latest_updates, start_update_log
from sluice.streaming.workdir import new_run_dir

T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)
TOPIC_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                          ("partition", pa.int32()), ("offset", pa.int64()),
                          ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
MAP_SCHEMA = pa.schema([("snapshot_id", pa.int64()), ("taken_at", pa.timestamp("us", tz="UTC")),
                        ("area_code", pa.string()), ("members", pa.string())])


def _write_topic(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in TOPIC_SCHEMA]
    table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, TOPIC_SCHEMA)], schema=TOPIC_SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


def _write_map(folder, name, sid, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"snapshot_id": [sid] * len(rows), "taken_at": [T0] * len(rows),
                      "area_code": [a for a, _ in rows], "members": [m for _, m in rows]}, schema=MAP_SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


def _rows(messages, start=0, key=b"dev-1"):
    return [(key, m if m is None else m.encode(), "data", 0, start + i, T0 + timedelta(seconds=start + i), 0)
            for i, m in enumerate(messages)]


def _run(spark, topic_dir, map_dir, paths, **kw):
    q = start_etl_stream(spark, TopicSource(path=topic_dir, max_files_per_trigger=1), file_map_loader(map_dir),
                         MessageSink(path=paths.output), paths.rejects, paths.checkpoint, available_now=True, **kw)
    q.awaitTermination()
    assert q.exception() is None


def _parsed(spark, paths):
    return brute.multiset(json.loads(r.value) for r in read_messages(spark, paths.output).collect())


def test_stream_equals_batch_and_restart(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001", "topic_messages.parquet")
    table = pq.read_table(src)
    work = tempfile.mkdtemp(prefix="stream-")
    topic_dir = os.path.join(work, "topic")
    os.makedirs(topic_dir)
    parts = [table.filter(pa.compute.equal(table["partition"], p)) for p in range(12)]
    for p in range(6):
        pq.write_table(parts[p], os.path.join(topic_dir, f"part-{p:02d}.parquet"))
    paths = StreamPaths(os.path.join(work, "run"))
    map_dir = os.path.join(data_dir, "sf0.001", "area_snapshots.parquet")
    _run(spark, topic_dir, map_dir, paths)
    # The job stops; more records land; it restarts from its checkpoint.
    for p in range(6, 12):
        pq.write_table(parts[p], os.path.join(topic_dir, f"part-{p:02d}.parquet"))
    _run(spark, topic_dir, map_dir, paths)
    _run(spark, topic_dir, map_dir, paths)
    want = brute.multiset(json.loads(r.value) for r in topic.etl_batch(spark, os.path.join(data_dir, "sf0.001"))
                          .collect())
    assert _parsed(spark, paths) == want
    rejects = spark.read.parquet(paths.rejects)
    assert rejects.count() == topic.message_rejects(spark, os.path.join(data_dir, "sf0.001")).count()


def test_map_refresh_reaches_next_batch(spark):
    work = tempfile.mkdtemp(prefix="refresh-")
    topic_dir, map_dir = os.path.join(work, "topic"), os.path.join(work, "map")
    # Made-up messages and area maps.
    first = '{"id":1,"countryCode":"US","data":[{"type":"s1"}]}'
    third = '{"countryCode":"HK","data":[{"countryCode":"US","data":[1]}]}'
    _write_map(map_dir, "v1.parquet", 1, [("AREA_A", "US,CA"), ("AREA_B", "TW,HK,CA")])
    _write_topic(topic_dir, "b0.parquet", _rows([first]))
    paths = StreamPaths(os.path.join(work, "run"))
    _run(spark, topic_dir, map_dir, paths)
    _write_map(map_dir, "v2.parquet", 2, [("AREA_Z", "US")])
    _write_topic(topic_dir, "b1.parquet", _rows([first, third], start=10))
    _run(spark, topic_dir, map_dir, paths)
    want = brute.multiset([{"id": 1, "countryCode": "AREA_A", "type": "s1"},
                           {"id": 1, "countryCode": "AREA_Z", "type": "s1"}, {}])
    assert _parsed(spark, paths) == want


def test_dedup_stream_keeps_one_copy(spark):
    work = tempfile.mkdtemp(prefix="dedup-")
    topic_dir = os.path.join(work, "topic")
    msg = '{"id":1,"countryCode":"US","data":[{}]}'
    # Made-up records: a re-send in a later file, a same value under another key,
    # and two tombstones.
    _write_topic(topic_dir, "a.parquet", _rows([msg, None]))
    _write_topic(topic_dir, "b.parquet", _rows([msg, None], start=5) + _rows([msg], start=9, key=None))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    kept = drop_resent(TopicSource(path=topic_dir, max_files_per_trigger=1).read_stream(spark))
    q = (kept.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = Counter((r.key, r.value) for r in spark.read.parquet(out).collect())
    assert got == Counter({(b"dev-1", msg.encode()): 1, (b"dev-1", None): 2, (None, msg.encode()): 1})




def test_device_sessions_stream(spark):
    work = tempfile.mkdtemp(prefix="sessions-")
    topic_dir = os.path.join(work, "topic")
    # Made-up records: two bursts, then a late record that bridges them.
    base = [(b"k", b"{}", "data", 0, i, T0 + timedelta(minutes=m), 0) for i, m in enumerate([0, 10, 50, 70])]
    late = [(b"k", b"{}", "data", 0, 9, T0 + timedelta(minutes=35), 0), (None, b"{}", "data", 0, 10, T0, 0)]
    _write_topic(topic_dir, "a.parquet", base)
    _write_topic(topic_dir, "b.parquet", late)
    log, ck = os.path.join(work, "log"), os.path.join(work, "ck")
    q = start_update_log(device_slots(TopicSource(path=topic_dir, max_files_per_trigger=1).read_stream(spark)),
                         log, ck, available_now=True)
    q.awaitTermination()
    rows = join_slots(latest_updates(spark, log, ["key_text", "slot"])).collect()
    assert [(r.key_text, r.records) for r in rows] == [("k", 5)]
    assert rows[0].session_end.replace(tzinfo=None) == (T0 + timedelta(minutes=100)).replace(tzinfo=None)


def test_history_merge_equals_full_build(spark, data_dir):
    versions = spark.read.parquet(os.path.join(data_dir, "sf0.001", "area_snapshots.parquet"))
    ids = sorted(r.snapshot_id for r in versions.select("snapshot_id").distinct().collect())
    history = spark.createDataFrame([], "code string, area_code string, valid_from timestamp, valid_to timestamp, "
                                        "first_snapshot_id bigint, last_snapshot_id bigint")
    for sid in ids:
        # The history is a few hundred rows; materializing it keeps the plan short.
        merged = merge_version(history, versions.where(f"snapshot_id = {sid}"))
        history = spark.createDataFrame(merged.collect(), history.schema)
    again = merge_version(history, versions.where(f"snapshot_id = {ids[-1]}"))
    full = build_history(versions)
    assert Counter(map(tuple, history.collect())) == Counter(map(tuple, full.collect()))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, full.collect()))


def test_history_survives_failed_merges(spark, data_dir):
    versions = spark.read.parquet(os.path.join(data_dir, "sf0.001", "area_snapshots.parquet"))
    path = new_run_dir(spark, "history")
    merge_versions(versions.where("snapshot_id <= 2"), path)
    half = merge_versions(versions.where("snapshot_id <= 2"), path).limit(3)
    unfinished = half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(f"{path}/merged=3-half")  # some rows of a merge that failed
    unfinished.parquet(f"{path}/merged=4")
    want = Counter(map(tuple, build_history(versions).collect()))
    for _ in range(2):
        assert Counter(map(tuple, merge_versions(versions, path).collect())) == want


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_files_that_only_spark_can_open(spark, data_dir, as_folder):
    """The tables are reached through a mount that Python's own functions don't know."""
    mounts, mount = spark._jsc.hadoopConfiguration(), "folder" if as_folder else "file"
    mounts.set(f"fs.viewfs.mounttable.{mount}.link./odd", f"file://{os.path.realpath(os.path.join(data_dir, 'odd'))}")
    folder = new_run_dir(spark, "topic")
    mounts.set(f"fs.viewfs.mounttable.{mount}.link./copy", folder if folder.startswith("file:") else f"file://{folder}")
    path = f"viewfs://{mount}/odd/topic_messages.parquet"
    records = spark.read.parquet(path)
    if as_folder:
        records.repartition(3).write.parquet(folder)
        path = f"viewfs://{mount}/copy"
    out = new_run_dir(spark, "out")
    stream = TopicSource(path=path).read_stream(spark).select("partition", "offset")
    query = stream.writeStream.option("path", out).option("checkpointLocation", new_run_dir(spark, "ck"))
    query.trigger(availableNow=True).start().awaitTermination()
    found = spark.read.parquet(out)
    assert found.count() == records.count() == found.distinct().count()
