"""Stored tables against plain Python over the odd tables: any order, repeated and failed runs."""

import json
import os
from collections import Counter
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from sluice.operators import backfill, items_table
from sluice.plans import common, topic
from sluice.sources.parted import PartedTable
from sluice.streaming.workdir import new_run_dir


@pytest.fixture(scope="module")
def odd(data_dir):
    tables = os.path.join(data_dir, "odd")
    return tables, *(pq.read_table(os.path.join(tables, f"{t}.parquet")).to_pylist() for t in ("topic_messages", "area_snapshots"))


def versions_by_id(snapshots):
    by_id = {}
    for row in snapshots:
        by_id.setdefault(row["snapshot_id"], []).append((row["area_code"], row["members"]))
    return {i: brute.area_index(rows) for i, rows in by_id.items()}


def test_items_of_current_envelopes(spark, odd):
    tables, records, snapshots = odd
    index, current, without_id = versions_by_id(snapshots)[max(r["snapshot_id"] for r in snapshots)], {}, Counter()
    for r in records:
        if brute.status(r["value"]) == "ok":
            envelope = json.loads(r["value"])
            number = envelope.get("id")
            if isinstance(number, int) and not isinstance(number, bool) and -(2**63) <= number < 2**63:
                place = (r["timestamp"], r["partition"], r["offset"])
                current[number] = max(current.get(number, (place, envelope)), (place, envelope), key=lambda x: x[0])
            else:
                without_id[r["partition"], r["offset"]] += 1
    want = Counter()
    for number, ((time, partition, offset), envelope) in current.items():
        for i, item in enumerate(brute.flatten(envelope)):
            sku = item.get("sku")
            want[number, i, partition, offset, time.replace(tzinfo=None), sku if isinstance(sku, str) else None, index.get(item["countryCode"])] += 1

    topic_records, areas = common.topic(spark, tables), common.latest_index(spark, tables)
    days = sorted({r["timestamp"].astimezone(timezone.utc).date() if r["timestamp"].tzinfo else r["timestamp"].date() for r in records})
    path = new_run_dir(spark, "items")
    for day in [*days[::-1], days[0], days[-1]]:  # backwards, and two of them again
        items_table.load_day(topic_records, areas, day, path)
    found = items_table.read_items(spark, path).select("message_id", "item_index", "partition", "offset", "record_time", "sku", "area_code")
    assert Counter(map(tuple, found.collect())) == want
    aside = items_table.aside_table(spark, path).read()
    assert Counter((r.partition, r.offset) for r in aside.collect()) == without_id


def test_later_envelopes_replace_earlier_ones_whole(spark):
    # Made-up messages: id 1 loses an item on the second day and all of them on the third.
    days = [("2026-01-01", [1, 2]), ("2026-01-02", [3]), ("2026-01-03", [])]
    rows = [(None, json.dumps({"id": 1, "data": [{"qty": q} for q in items]}).encode(), "t", 0, i, day) for i, (day, items) in enumerate(days)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp string")
    records = records.withColumn("timestamp", records["timestamp"].cast("timestamp"))
    areas = spark.createDataFrame([], "code string, area_code string")
    path, dates = new_run_dir(spark, "items"), [row.d for row in records.selectExpr("date(timestamp) d").orderBy("d").collect()]
    seen = []
    for i in (1, 0, 2, 1):
        items_table.load_day(records, areas, dates[i], path)
        seen.append([r.qty for r in items_table.read_items(spark, path).collect()])
    assert seen == [[3], [3], [], []]


def test_a_day_that_lies_in_one_file_is_parsed_by_all_cores(spark, odd):
    records = common.topic(spark, odd[0]).coalesce(1)
    parsed = items_table._with_ids(records).groupBy(F.spark_partition_id()).count().collect()
    assert len(parsed) >= spark.sparkContext.defaultParallelism
    assert max(r["count"] for r in parsed) <= 2 * min(r["count"] for r in parsed)


def test_published_messages_follow_a_new_map(spark, odd):
    tables, records, snapshots = odd
    indexes, taken = versions_by_id(snapshots), {r["taken_at"]: r["snapshot_id"] for r in snapshots}
    newest, want = indexes[max(indexes)], {}
    for r in records:
        if brute.status(r["value"]) == "ok":
            old = taken[max(t for t in taken if t <= r["timestamp"])]
            for i, item in enumerate(brute.flatten(json.loads(r["value"]))):
                before, after = (index.get(item["countryCode"]) for index in (indexes[old], newest))
                if before != after:
                    message = {k: v for k, v in (item | {"countryCode": after}).items() if v is not None}
                    want[r["partition"], r["offset"], i] = (old, before, after, brute.canon(message))

    versions, path = common.area_versions(spark, tables), new_run_dir(spark, "published")
    table = backfill.published_table(spark, f"{path}/messages")
    backfill.publish_messages(common.parsed_topic(spark, tables), versions, table)
    found = backfill.correct_messages(table, versions, f"{path}/first").collect()
    assert len(found) == len(want) > 0
    assert {tuple(r[:3]): (*r[3:6], brute.canon(json.loads(r.value))) for r in found} == want
    batch = brute.multiset(json.loads(r.value) for r in topic.etl_batch(spark, tables).collect())
    assert brute.multiset(json.loads(r.value) for r in table.read().collect()) == batch
    assert backfill.correct_messages(table, versions, f"{path}/second").count() == 0


def test_a_failed_change_leaves_the_table_as_it_was(spark):
    table = PartedTable(spark, new_run_dir(spark, "parted"), "n int")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    assert table.read().count() == 0
    table.publish(dict.fromkeys("ab", table.write(rows)))
    table.write(rows.withColumn("n", rows["n"] + 10))  # never published
    spark.createDataFrame([("a", "x")], "part string, load string").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table.path}/lists/99999999-half"
    )
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in table.read(["b", "c"]).collect()] == [(2, "b")]
