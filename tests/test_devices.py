"""Device reports against plain Python."""

import json
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import pyarrow.parquet as pq
import pytest

import brute
from sluice.operators.device_overlap import area_overlaps, summarise_days, summary_table
from sluice.operators.lookup import country_area_index
from sluice.operators.session_areas import split_sessions
from sluice.operators.validate import parse_envelopes
from sluice.plans import devices
from sluice.sources.area_map import latest_version
from sluice.streaming.workdir import new_run_dir


def _tables(data_dir, scale):
    rows = pq.read_table(os.path.join(data_dir, scale, "topic_messages.parquet")).to_pylist()
    snaps = pq.read_table(os.path.join(data_dir, scale, "area_snapshots.parquet")).to_pylist()
    versions = defaultdict(list)
    for r in snaps:
        versions[r["taken_at"], r["snapshot_id"]].append((r["area_code"], r["members"]))
    return rows, [(taken, brute.area_index(areas)) for (taken, _), areas in sorted(versions.items())]


def _split_sessions(rows, versions):
    by_key, want = defaultdict(list), {}
    for r in rows:
        if r["key"] is not None:
            by_key[bytes(r["key"])].append(r)
    for key, records in by_key.items():
        start = last = None
        for r in sorted(records, key=lambda r: r["timestamp"]):
            if last is None or r["timestamp"] - last > timedelta(minutes=30):
                start, found = r["timestamp"], defaultdict(lambda: defaultdict(list))
                want[key, start] = found
            last = r["timestamp"]
            if brute.status(r["value"]) == "ok":
                message = json.loads(r["value"])
                code = brute.code_text(message.get("countryCode"))
                index = [index for taken, index in versions if taken <= last][-1]
                found[code][index.get(code)] += [last] * len(message["data"])
    return Counter(
        (*place, code, area, len(times), min(times), max(times))
        for place, found in want.items() for code, areas in found.items()
        for area, times in areas.items() if times and sum(map(bool, areas.values())) > 1
    )


def _collected(df):
    return Counter((bytes(r[0]), *(x.replace(tzinfo=None) if isinstance(x, datetime) else x for x in r[1:])) for r in df.collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sessions_cut_by_a_new_map(spark, data_dir, scale):
    rows, versions = _tables(data_dir, scale)
    naive = [{**r, "timestamp": r["timestamp"].replace(tzinfo=None)} for r in rows]
    want = _split_sessions(naive, [(taken.replace(tzinfo=None), index) for taken, index in versions])
    assert _collected(devices.session_area_splits(spark, os.path.join(data_dir, scale))) == want


def test_session_over_several_maps(spark):
    # Made-up records of two devices every 20 minutes, while US changes its area and returns.
    t = datetime(2026, 5, 1, 10, tzinfo=timezone.utc)
    us, none = b'{"countryCode":"US","data":[{},{}]}', b'{"countryCode":"US","data":[]}'
    rows = [(k, us if i % 3 else none, t + timedelta(minutes=20 * i)) for i in range(12) for k in (b"a", b"\xff")]
    rows += [(b"a", b"{", t + timedelta(minutes=250)), (b"a", us, t + timedelta(minutes=280)), (None, us, t)]
    maps = [(1, t - timedelta(1), "A", "US"), (2, t + timedelta(minutes=45), "B", "US"), (3, t + timedelta(minutes=90), "A", "US,FR"), (4, t + timedelta(minutes=270), "A", "FR")]
    records = spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp")
    found = split_sessions(parse_envelopes(records), spark.createDataFrame(maps, "snapshot_id long, taken_at timestamp, area_code string, members string"))
    naive = [{"key": k, "value": v, "timestamp": at.replace(tzinfo=None)} for k, v, at in rows]
    want = _split_sessions(naive, [(at.replace(tzinfo=None), brute.area_index([(area, codes)])) for _, at, area, codes in maps])
    assert {area for _, _, _, area, *_ in want} == {"A", "B", None} and _collected(found) == want


def test_devices_that_areas_share(spark, data_dir):
    rows, versions = _tables(data_dir, "sf0.01")
    seen = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r["key"] is not None and brute.status(r["value"]) == "ok":
            message = json.loads(r["value"])
            area = versions[-1][1].get(brute.code_text(message.get("countryCode")))
            if area is not None and message["data"]:
                seen[r["timestamp"].date()][area].add(r["key"])

    def check(found, first, last):
        areas = defaultdict(set)
        for day in seen:
            if first <= day <= last:
                for area, keys in seen[day].items():
                    areas[area] |= keys
        got = {(r.area_a, r.area_b): (r.devices_both, r.devices_either) for r in found.collect()}
        assert sorted(got) == list(combinations(sorted(areas), 2))
        for (a, b), (both, either) in got.items():
            most = 0.05 * len(areas[a] | areas[b])
            assert abs(either - len(areas[a] | areas[b])) <= most and abs(both - len(areas[a] & areas[b])) <= most

    tables = os.path.join(data_dir, "sf0.01")
    check(devices.area_device_overlap_approx(spark, tables), date.min, date.max)
    records = spark.read.parquet(os.path.join(tables, "topic_messages.parquet"))
    index = country_area_index(latest_version(spark.read.parquet(os.path.join(tables, "area_snapshots.parquet"))))
    table = summary_table(spark, new_run_dir(spark, "summaries-test"))
    assert area_overlaps(table).count() == 0
    for first, last in [(3, 4), (2, 3), (3, 3)]:  # some days twice
        summarise_days(records, index, date(2026, 5, first), date(2026, 5, last), table)
    check(area_overlaps(table), date(2026, 5, 2), date(2026, 5, 4))
    check(area_overlaps(table, date(2026, 5, 3), date(2026, 5, 3)), date(2026, 5, 3), date(2026, 5, 3))
