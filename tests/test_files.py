"""The landed-file jobs against a plain-Python statement of the rules."""

import json
import os

import pyarrow.parquet as pq
import pytest

import brute
from sluice.plans import files

BOM = "﻿"


def _clean(line_no, value):
    if line_no == 1 and value.startswith(BOM):
        value = value[1:]
    return value[:-1] if value.endswith("\r") else value


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_files_match_plain_python(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    lines = pq.read_table(os.path.join(tables, "envelope_files.parquet")).to_pylist()
    snaps = pq.read_table(os.path.join(tables, "area_snapshots.parquet")).to_pylist()
    newest = max(r["snapshot_id"] for r in snaps)
    index = brute.area_index([(r["area_code"], r["members"]) for r in snaps if r["snapshot_id"] == newest])

    want_status, want_msgs = {}, []
    for r in lines:
        text = _clean(r["line_no"], r["value"])
        key = (r["file_name"], r["line_no"])
        if text.strip(" \t\n\r\x0b\x0c") == "":
            want_status[key] = "blank"
            continue
        want_status[key] = brute.status(text.encode("utf-8"))
        want_msgs += [{"f": list(key), "m": m} for m in brute.messages([text.encode("utf-8")], index)]

    got_status = {(r.file_name, r.line_no): r.status for r in files.file_line_validation(spark, tables).collect()}
    assert got_status == want_status
    got_msgs = [{"f": [r.file_name, r.line_no], "m": json.loads(r.value)} for r in files.etl_files(spark, tables).collect()]
    assert brute.multiset(got_msgs) == brute.multiset(want_msgs)


def test_duplicate_files_found(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    lines = pq.read_table(os.path.join(tables, "envelope_files.parquet")).to_pylist()
    content = {}
    for r in lines:
        content.setdefault(r["file_name"], []).append((r["line_no"], r["value"]))
    groups = {}
    for name, rows in content.items():
        groups.setdefault(tuple(sorted(rows)), []).append(name)
    want = {min(g): (len(g), len(content[min(g)]), sorted(g)[1:]) for g in groups.values() if len(g) > 1}
    got = {r.first_file: (r.copies, r.lines, list(r.other_files)) for r in files.landed_file_duplicates(spark, tables).collect()}
    assert got == want
