"""A current table of items by message id, loaded one day of records at a time.

The envelope with the latest record time is current and replaces earlier ones of its id
whole.  The table has a part for each UTC day of record times, and an id's rows lie in the
day of its current envelope.  As a later day always wins, days can be loaded in any order and
again.  A load reads only its own day's records; of the stored days it reads the ids, and
rewrites only those that held an envelope which is now replaced.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.json import integer_value
from sluice.operators.flatten import flatten_envelopes
from sluice.operators.recode import recode
from sluice.operators.typed import typed_columns
from sluice.operators.validate import ENVELOPE, ITEMS, VALID, keep_where, parse_envelopes
from sluice.sources.parted import PartedTable
from sluice.sources.tables import spread_evenly

ITEM_COLUMNS = (
    "message_id bigint, item_index int, partition int, offset bigint, record_time timestamp, type string, sku string, "
    "source string, qty int, price double, area_code string, event_time timestamp"
)
ASIDE_COLUMNS = "topic string, partition int, offset bigint, record_time timestamp, key binary, value binary"


def items_table(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, f"{path}/items", ITEM_COLUMNS)


def aside_table(spark: SparkSession, path: str) -> PartedTable:
    """Valid envelopes without an integer id, with their raw bytes."""
    return PartedTable(spark, f"{path}/without-id", ASIDE_COLUMNS)


def _with_ids(records: DataFrame) -> DataFrame:
    """Parsed records with message_id and no_items; an envelope without items gets an empty one."""
    parsed = parse_envelopes(spread_evenly(records)).withColumn("message_id", integer_value(F.col(ENVELOPE)["id"]))
    aside = F.col(VALID) & F.col("message_id").isNull()
    raw = [F.when(aside, F.col(name)).alias(name) for name in ("key", "value")]
    no_items = F.coalesce(F.size(ITEMS) == 0, F.lit(False))
    empty = F.array(F.map_filter(ENVELOPE, lambda k, v: F.lit(False)))
    return parsed.select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"), *raw, "message_id", no_items.alias("no_items"),
        ENVELOPE, F.when(no_items, empty).otherwise(F.col(ITEMS)).alias(ITEMS), VALID, aside.alias("aside"),
    )


def current_items(parsed: DataFrame, index: DataFrame) -> DataFrame:
    """The items of each id's latest envelope; one without items has one row with a null item_index."""
    flat = flatten_envelopes(parsed, "partition", "offset", "record_time", "message_id", "no_items")
    typed = recode(flat, index).select("partition", "offset", "record_time", "message_id", "no_items", "item_index", *typed_columns(F.col("record")))
    place = F.struct("record_time", "partition", "offset")
    latest = F.max(place).over(Window.partitionBy("message_id"))
    rows = typed.where(F.col("message_id").isNotNull()).withColumn("latest", latest).where(place == F.col("latest"))
    rows = rows.withColumn("item_index", F.when(~F.col("no_items"), F.col("item_index")))
    return rows.select(*(part.split()[0] for part in ITEM_COLUMNS.split(", ")))


def load_day(records: DataFrame, index: DataFrame, day: date, path: str) -> None:
    """Merge the records stamped on one UTC day into the tables under ``path``.

    ``records`` may hold other days too; ``index`` tells the area of each country.
    """
    spark, name = records.sparkSession, day.isoformat()
    table, aside = items_table(spark, path), aside_table(spark, path)
    own_day = (F.col("timestamp") >= F.lit(name).cast("timestamp")) & (F.col("timestamp") < F.lit((day + timedelta(1)).isoformat()).cast("timestamp"))
    parsed = _with_ids(records.where(own_day)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loads = table.parts()
        later = table.read_loads({part: load for part, load in loads.items() if part > name})
        rows = current_items(parsed, index).join(later.select("message_id").distinct(), "message_id", "left_anti")
        new = table.write(rows.withColumn("part", F.lit(name)))
        left = keep_where(parsed, F.col("aside"), "topic", "partition", "offset", "record_time", "key", "value")
        set_aside = aside.write(left.withColumn("part", F.lit(name)))
    finally:
        parsed.unpersist()
    ids = table.read_loads({name: new}).select("message_id").distinct()
    earlier = table.read_loads({part: load for part, load in loads.items() if part < name})
    touched = [row.part for row in earlier.join(ids, "message_id", "left_semi").select("part").distinct().collect()]  # days
    changed = {name: new}
    if touched:
        kept = earlier.where(F.col("part").isin(touched)).join(ids, "message_id", "left_anti")
        changed |= dict.fromkeys(touched, table.write(kept))
    aside.publish({name: set_aside})
    table.publish(changed)


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """One row for each item of the current envelopes."""
    return items_table(spark, path).read().where(F.col("item_index").isNotNull()).drop("part")
