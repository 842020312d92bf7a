"""Topic reports against plain-Python statements over the odd tables."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq

import brute
from sluice.plans import topic


def _topic(data_dir):
    tables = os.path.join(data_dir, "odd")
    rows = pq.read_table(os.path.join(tables, "topic_messages.parquet")).to_pylist()
    snaps = pq.read_table(os.path.join(tables, "area_snapshots.parquet")).to_pylist()
    newest = max(r["snapshot_id"] for r in snaps)
    index = brute.area_index([(r["area_code"], r["members"]) for r in snaps if r["snapshot_id"] == newest])
    return tables, rows, index


def _valid(rows):
    for r in rows:
        if brute.status(r["value"]) == "ok":
            yield r, json.loads(r["value"].decode("utf-8"))


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_field_profile(spark, data_dir):
    tables, rows, _ = _topic(data_dir)
    occ, msgs = Counter(), Counter()
    for r, o in _valid(rows):
        seen = set()
        for k, v in o.items():
            occ[("envelope", k, _json_type(v))] += 1
            seen.add(("envelope", k, _json_type(v)))
        for item in o["data"]:
            for k, v in item.items():
                occ[("item", k, _json_type(v))] += 1
                seen.add(("item", k, _json_type(v)))
        msgs.update(seen)
    got = {(r.level, r.field, r.json_type): (r.occurrences, r.messages) for r in topic.field_profile(spark, tables).collect()}
    assert got == {k: (occ[k], msgs[k]) for k in occ}


def test_item_counts_and_rejects(spark, data_dir):
    tables, rows, _ = _topic(data_dir)
    want = Counter()  # records that are JSON objects, valid envelopes or not
    for r in rows:
        if brute.status(r["value"]) in ("ok", "no_data", "data_not_array", "bad_item"):
            data = json.loads(r["value"]).get("data")
            want[r["partition"], r["offset"], len(data) if isinstance(data, list) else None] += 1
    assert Counter((r.partition, r.offset, r.n_items) for r in topic.item_counts(spark, tables).collect()) == want
    want = Counter((r["partition"], r["offset"], s, r["value"]) for r in rows if (s := brute.status(r["value"])) != "ok")
    got = topic.message_rejects(spark, tables).collect()
    assert Counter((r.partition, r.offset, r.status, r.value and bytes(r.value)) for r in got) == want
