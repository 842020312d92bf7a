"""Correct published messages after a new area map, leaving the others alone.

Published messages are stored with the country code and area they were made from, since the
message itself only has the area.  All messages of a country lie in one of a fixed number of
parts.  So a new map is first compared with the earlier versions, which are small, and only
parts that hold a country whose area changed are read and written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import as_record
from sluice.operators.asof import assign_version
from sluice.operators.flatten import flatten_envelopes
from sluice.operators.lookup import attach_area, country_area_index
from sluice.operators.recode import output_message, recode, recode_record
from sluice.sources.area_map import latest_version
from sluice.sources.parted import PartedTable

PARTS = 64
PUBLISHED_COLUMNS = "partition int, offset bigint, item_index int, snapshot_id bigint, country_code string, area_code string, value string"
KEY = ("partition", "offset", "item_index")


def published_table(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, path, PUBLISHED_COLUMNS)


def _part(code: str) -> Column:
    return F.pmod(F.xxhash64(code), F.lit(PARTS)).cast("string")


def publish_messages(parsed: DataFrame, versions: DataFrame, table: PartedTable) -> None:
    """Publish the messages of parsed records, each recoded by the map in force at its record's time."""
    dated = assign_version(flatten_envelopes(parsed, "partition", "offset", "timestamp"), "timestamp", versions)
    rows = recode(dated, country_area_index(versions), keys=("snapshot_id",))
    rows = rows.select(*KEY, "snapshot_id", "country_code", "area_code", output_message(F.col("record")).alias("value"))
    load = table.write(rows.withColumn("part", _part("country_code")))
    table.publish({str(part): load for part in range(PARTS)})


def corrections(published: DataFrame, versions: DataFrame) -> DataFrame:
    """All rows of ``published`` with new_area, its newest map's area, and ``changes``, whether that differs."""
    newest = country_area_index(latest_version(versions))
    rows = attach_area(published, "country_code", newest, area_name="new_area")
    return rows.withColumn("changes", ~F.col("area_code").eqNullSafe(F.col("new_area")))


def parts_to_correct(versions: DataFrame) -> list[str]:
    """Parts with a country that any earlier version gave another area than the newest does."""
    by_code = country_area_index(versions).groupBy("code").agg(F.count_distinct("area_code").alias("areas"), F.count("*").alias("in_versions"))
    moved = by_code.where((F.col("areas") > 1) | (F.col("in_versions") < versions.select(F.count_distinct("snapshot_id")).scalar()))
    return [row.part for row in moved.select(_part("code").alias("part")).distinct().collect()]  # up to PARTS


def correct_messages(table: PartedTable, versions: DataFrame, corrected: str) -> DataFrame:
    """Bring published messages up to the newest map and return those that changed.

    The changed messages are written to ``corrected``, a new folder, and then take the place of
    the published ones, all at once.  A second run finds nothing to correct.
    """
    spark, parts = versions.sparkSession, parts_to_correct(versions)
    newest = versions.select(F.max("snapshot_id")).scalar()
    judged = corrections(table.read(parts), versions)
    record = recode_record(as_record(F.parse_json("value")), F.col("new_area"))
    value = F.when(F.col("changes"), output_message(record)).otherwise(F.col("value"))
    found = judged.where("changes").select(
        *KEY, F.col("snapshot_id").alias("old_snapshot_id"), F.col("area_code").alias("old_area"), "new_area", value.alias("value"), "part"
    )
    found.write.parquet(corrected)
    result = spark.read.schema(found.schema).parquet(corrected)
    touched = [row.part for row in result.select("part").distinct().collect()]  # up to PARTS
    if touched:
        rows = judged.where(F.col("part").isin(touched)).select(
            *KEY,
            F.when(F.col("changes"), newest).otherwise(F.col("snapshot_id")).alias("snapshot_id"),
            "country_code",
            F.col("new_area").alias("area_code"),
            value.alias("value"),
            "part",
        )
        table.publish(dict.fromkeys(touched, table.write(rows)))
    return result.drop("part")
