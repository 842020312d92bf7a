"""Times that records state themselves, UTC days in any session zone, and device sessions."""

import os
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sluice.operators.lookup import country_area_index
from sluice.plans import area_map, streams
from sluice.sources.topic import TopicSource
from sluice.streaming.windows import event_time_area_counts, latest_updates, start_update_log
from test_streaming import _write_topic

T0 = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("files", [1, 5])
def test_late_and_future_events_dont_depend_on_batches(spark, files):
    # Made-up envelopes: minutes that eventTime is off from the record's time.
    off = [0, 60 * 24 * 365 * 10, -59, -61, 0, 5, -30, 99999999999999, 0, -5]
    work = tempfile.mkdtemp(prefix="event-time-")
    rows = []
    for i, minutes in enumerate(off):
        at = T0 + timedelta(seconds=i)
        event = int(at.timestamp() * 1000) + minutes * 60_000
        rows.append((b"k", f'{{"eventTime":{event},"countryCode":"US","data":[{{}}]}}'.encode(), "data", 0, i, at, 0))
    for f in range(files):
        _write_topic(os.path.join(work, "topic"), f"{f}.parquet", rows[f * len(rows) // files : (f + 1) * len(rows) // files])
    versions = spark.createDataFrame([(1, "A", "US")], "snapshot_id long, area_code string, members string")
    stream = TopicSource(path=os.path.join(work, "topic"), max_files_per_trigger=1).read_stream(spark)
    log = os.path.join(work, "log")
    query = start_update_log(event_time_area_counts(stream, country_area_index(versions)), log, os.path.join(work, "ck"), True)
    query.awaitTermination()
    counts = latest_updates(spark, log, ["window_start", "area_code"]).agg(F.sum("items"), F.max("window_end")).first()
    assert counts[0] == 7
    assert counts[1].astimezone(timezone.utc) == T0 + timedelta(minutes=10)


def test_files_out_of_time_order_lose_no_events(spark):
    # Made-up envelopes, a file for each day, the latest day first.
    work = tempfile.mkdtemp(prefix="file-order-")
    for i, day in enumerate([6, 5, 3, 0, 1]):
        at = T0 + timedelta(days=day)
        value = f'{{"eventTime":{int(at.timestamp() * 1000)},"countryCode":"US","data":[{{}}]}}'.encode()
        _write_topic(os.path.join(work, "topic"), f"{i}.parquet", [(b"k", value, "data", 0, i, at, 0)])
    versions = spark.createDataFrame([(1, "A", "US")], "snapshot_id long, area_code string, members string")
    stream = TopicSource(path=os.path.join(work, "topic"), max_files_per_trigger=1).read_stream(spark)
    log = os.path.join(work, "log")
    query = start_update_log(event_time_area_counts(stream, country_area_index(versions)), log, os.path.join(work, "ck"), True)
    query.awaitTermination()
    assert latest_updates(spark, log, ["window_start", "area_code"]).count() == 5


@pytest.mark.parametrize(
    "query",
    [
     area_map.area_membership_by_time],
)
def test_days_and_hours_are_utc(spark, data_dir, query):
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = query(spark, os.path.join(data_dir, "odd"))
            times = [F.unix_micros(c).alias(c) if t == "timestamp" else F.round(c, 6).alias(c) if t == "double" else F.col(c)
                     for c, t in found.dtypes]
            results.append(Counter(map(tuple, found.select(*times).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] and results[0] == results[1] == results[2]


def test_device_sessions_match_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    times = defaultdict(list)
    topic = spark.read.parquet(os.path.join(folder, "topic_messages.parquet")).where("key IS NOT NULL")
    for key, at in topic.select(F.col("key").cast("string"), F.unix_micros("timestamp")).collect():
        times[key].append(at)
    gap, want = 1800 * 10**6, Counter()
    for key, own in times.items():
        session = []
        for at in sorted(own):
            if session and at - session[-1] > gap:
                want[key, session[0], session[-1] + gap, len(session)] += 1
                session = []
            session.append(at)
        want[key, session[0], session[-1] + gap, len(session)] += 1
    found = streams.device_sessions_stream(spark, folder)
    got = found.select("key_text", F.unix_micros("session_start"), F.unix_micros("session_end"), "records").collect()
    assert Counter(map(tuple, got)) == want
