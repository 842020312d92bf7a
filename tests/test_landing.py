"""Messages spread over lines, against a plain reading of each file from the top."""

import json
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from sluice.operators.lookup import country_area_index
from sluice.plans.landing import load_landed
from sluice.sources.area_map import latest_version
from sluice.streaming.workdir import new_run_dir

BLANK = " \t\n\r\x0b\x0c"


def _is_object(text):
    return brute.status(text.encode()) not in ("bad_json", "bad_utf8")


def _read_file(lines):
    """(first line, last line, text or None for a malformed line) of one file, from the top."""
    texts = [line.removesuffix("\r") for line in lines]
    texts[0] = texts[0].removeprefix("﻿")
    i = 0
    while i < len(texts):
        if not texts[i].strip(BLANK):
            i += 1
            continue
        ends = range(i + 1, len(texts) + 1) if texts[i].lstrip().startswith("{") else []
        end = next((e for e in ends if texts[e - 1].rstrip().endswith("}") and _is_object("\n".join(texts[i:e]))), None)
        yield i + 1, end or i + 1, "\n".join(texts[i:end]) if end else None
        i = end or i + 1


def _made_up_files():
    """Envelopes made up for the test, printed in several ways, with lines cut, lost and blanked."""
    draw, files = random.Random(3), {}
    for f in range(12):
        lines = []
        for i in range(25):
            items = [{"type": draw.choice(["a{", "]b", 'c"']), "n": {"x": [i, {}]}} for _ in range(draw.randint(0, 3))]
            text = json.dumps({"id": i, "countryCode": "US", "data": items}, indent=draw.choice([None, None, 0, 2]))
            new = text.replace('"id"', '"user":{"u":1,"u":2},"id"').split("\n") if i % 9 == 0 else text.split("\n")
            if draw.random() < 0.3:  # damage
                at = draw.randrange(len(new))
                new[at : at + 1] = draw.choice([[], [new[at][: len(new[at]) // 2]], ["", new[at]], [new[at], "}"], [new[at] + "{"], ["[", new[at]]])
            lines += new
        files[f"f{f:02}"] = lines or [""]
    files["nested"] = ["[", '{"data":[', "{}", "]},", '{"data":[{}', "]}", "]", '{"data":', '[{"a":1}]}']
    files["z-copy"] = files["f03"]
    return files


@pytest.mark.parametrize("source", ["made up", "odd", "sf0.001"])
def test_landing_load(spark, data_dir, source):
    tables = os.path.join(data_dir, "odd" if source == "made up" else source)
    snaps = spark.read.parquet(os.path.join(tables, "area_snapshots.parquet"))
    newest = latest_version(snaps)
    index = brute.area_index([(r.area_code, r.members) for r in newest.collect()])
    if source == "made up":
        files = _made_up_files()
    else:
        files = {}
        rows = pq.read_table(os.path.join(tables, "envelope_files.parquet")).to_pylist()
        for r in sorted(rows, key=lambda r: r["line_no"]):
            files.setdefault(r["file_name"], []).append(r["value"])
    table = spark.createDataFrame([(f, i, v) for f, ls in files.items() for i, v in enumerate(ls, 1)], "file_name string, line_no int, value string")

    want, rejects, seen = Counter(), Counter(), set()
    for name in sorted(files):
        if tuple(files[name]) in seen:
            continue
        seen.add(tuple(files[name]))
        for first, last, text in _read_file(files[name]):
            status = "bad_json" if text is None else brute.status(text.encode())
            if status != "ok":
                rejects[name, first, last, status] += 1
                continue
            for i, message in enumerate(brute.messages([text.encode()], index)):
                want[name, first, last, i, brute.canon(message)] += 1
    assert source != "made up" or any(last > first for _, first, last, *_ in want)

    path = new_run_dir(spark, "landing-test")
    found = load_landed(table.repartition(3), country_area_index(newest), path).collect()
    assert Counter((r.file_name, r.line_no, r.last_line_no, r.item_index, brute.canon(json.loads(r.value))) for r in found) == want
    bad = spark.read.parquet(f"{path}/rejects").collect()
    assert Counter((r.file_name, r.line_no, r.last_line_no, r.reason) for r in bad) == rejects
