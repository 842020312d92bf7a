"""The transform on hand-made messages and against a plain-Python statement of it."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from sluice.operators.flatten import flatten_envelopes
from sluice.operators.lookup import country_area_index
from sluice.operators.recode import output_message, recode
from sluice.operators.validate import classify_messages
from sluice.plans import topic

# A made-up area map: the repeated CA, the space before PK and the trailing
# comma are deliberate.
AREAS = [("AREA_A", "US,CA"), ("AREA_B", "TW,HK,CA"), ("AREA_C", "IN, PK,86,")]

# Made-up messages, each with the output messages the rules give.
GOLDEN = [
    ('{"id":1,"countryCode":"US","data":[{"type":"s1","score":0.3},{"type":"s2","score":0.2}]}',
     [{"id": 1, "countryCode": "AREA_A", "type": "s1", "score": 0.3},
      {"id": 1, "countryCode": "AREA_A", "type": "s2", "score": 0.2}]),
    ('{"type":"outer","countryCode":"TW","data":[{"type":"inner"},{},{"type":null}]}',
     [{"type": "inner", "countryCode": "AREA_B"}, {"type": "outer", "countryCode": "AREA_B"},
      {"countryCode": "AREA_B"}]),
    ('{"countryCode":"HK","data":[{"countryCode":"US","data":[1]}]}', [{"countryCode": "AREA_B"}]),
    ('{"id":4,"data":[{"countryCode":"US"}]}', [{"id": 4}]),
    ('{"id":5,"countryCode":"ZZ","data":[{}]}', [{"id": 5}]),
    ('{"countryCode":"US","data":[]}', []),
    ('{"countryCode":"CA","data":[{},{}]}', [{"countryCode": "AREA_A"}, {"countryCode": "AREA_A"}]),
    ('{"id":8,"countryCode":"PK","data":[{}]}', [{"id": 8}]),
    ('{"id":9,"countryCode":"us","data":[{}]}', [{"id": 9}]),
    ('{"countryCode":86,"data":[{}]}', [{"countryCode": "AREA_C"}]),
    ('{"countryCode":"US","o":{"a":1},"data":[{"o":{"b":2}}]}', [{"countryCode": "AREA_A", "o": {"b": 2}}]),
    ('{"id":12,"countryCode":"","data":[{}]}', [{"id": 12}]),
    ('{"id":13,"countryCode":"U","data":[{}]}', [{"id": 13}]),
    ('{"Data":"1","k":true,"data":[{"K":[1,"二"]}]}', [{"Data": "1", "k": True, "K": [1, "二"]}]),
]

# Made-up malformed messages and the status each must get.
MALFORMED = [
    (b'{"countryCode":"US"}', "no_data"),
    (b'{"countryCode":"US","data":5}', "data_not_array"),
    (b'{"countryCode":"US","data":null}', "data_not_array"),
    (b'{"countryCode":"US","data":[{},null]}', "bad_item"),
    (b'{"countryCode":"US","data":[{},7]}', "bad_item"),
    (b'{"id":18,', "bad_json"),
    (b'{"a":1,"a":2,"data":[{}]}', "duplicate_key"),
    (b'{"a":{"b":1,"b":2},"data":[{}]}', "duplicate_key"),
    (b'[{"a":1,"a":2}]', "bad_json"),
    (b"{'a':1,'data':[]}", "bad_json"),
    (b"", "bad_json"),
    (b'{"data":[]} x', "bad_json"),
    (b'{"data":[]}]', "bad_json"),
    (b'{"data":[]},{"data":[]}', "bad_json"),
    (b'{"data":[]},"\\u0000\\u0001"]', "bad_json"),
    (b'{"data":[],"x":NaN}', "bad_json"),
    (b'[1,2]', "bad_json"),
    (b'null', "bad_json"),
    (b'{"data":"\xff"}', "bad_utf8"),
    (None, "null_value"),
    (b' \n{ "data" : [ {"x" : 1} ] }\r\n', "ok"),
    (b'{"note":"\\"\\u0000\\u0001\\"","data":[{}]}', "ok"),
    (b'{"Data":[1],"data":[]}', "ok"),
]


def _records(spark, values):
    rows = [(v if v is None else bytearray(v), "data", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")


def _areas(spark, rows=AREAS, sid=1):
    return spark.createDataFrame([(sid, a, m) for a, m in rows], "snapshot_id bigint, area_code string, members string")


def _run(spark, values, areas):
    parsed = classify_messages(_records(spark, values))
    rec = recode(flatten_envelopes(parsed, "partition", "offset"), country_area_index(areas))
    return [json.loads(r.value) for r in rec.select(output_message(F.col("record")).alias("value")).collect()]


def test_golden_messages(spark):
    values = [m.encode() for m, _ in GOLDEN]
    got = _run(spark, values, _areas(spark))
    want = [o for _, outs in GOLDEN for o in outs]
    assert brute.multiset(got) == brute.multiset(want)


def test_each_golden_case_alone(spark):
    areas = _areas(spark)
    for message, want in GOLDEN[:4]:
        assert brute.multiset(_run(spark, [message.encode()], areas)) == brute.multiset(want), message


def test_statuses(spark):
    values = [v for v, _ in MALFORMED]
    got = classify_messages(_records(spark, values)).select("offset", "status").collect()
    by_offset = {r.offset: r.status for r in got}
    for i, (v, want) in enumerate(MALFORMED):
        assert by_offset[i] == want, v
        assert brute.status(v) == want, v


def test_malformed_give_no_messages(spark):
    values = [v for v, s in MALFORMED if s != "ok"]
    assert _run(spark, values, _areas(spark)) == []


def test_refresh_replaces_map_whole(spark):
    # A newer map that lists only US: the old areas no longer match anything.
    newer = _areas(spark, [("AREA_Z", "US")], sid=2)
    got = _run(spark, [GOLDEN[0][0].encode(), GOLDEN[2][0].encode()], newer)
    want = [{"id": 1, "countryCode": "AREA_Z", "type": "s1", "score": 0.3},
            {"id": 1, "countryCode": "AREA_Z", "type": "s2", "score": 0.2}, {}]
    assert brute.multiset(got) == brute.multiset(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batch_matches_plain_python(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    raw = pq.read_table(os.path.join(tables, "topic_messages.parquet"), columns=["value"]).column("value").to_pylist()
    snaps = pq.read_table(os.path.join(tables, "area_snapshots.parquet")).to_pylist()
    newest = max(r["snapshot_id"] for r in snaps)
    index = brute.area_index([(r["area_code"], r["members"]) for r in snaps if r["snapshot_id"] == newest])
    want = brute.messages(raw, index)
    got = [json.loads(r.value) for r in topic.etl_batch(spark, tables).collect()]
    assert brute.multiset(got) == brute.multiset(want)

    statuses = {(r.partition, r.offset): r.status for r in topic.message_validation(spark, tables).collect()}
    rows = pq.read_table(os.path.join(tables, "topic_messages.parquet"),
                         columns=["partition", "offset", "value"]).to_pylist()
    for r in rows:
        assert statuses[(r["partition"], r["offset"])] == brute.status(r["value"])
