"""How many producer devices areas share, from small daily summaries.

For each UTC day and area a theta sketch of the device keys is stored.  Sketches of several
days merge into one that counts every device once, and two areas' sketches tell how many
devices are in both, so any span of days is answered without reading the records again.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import utc_day
from sluice.operators.flatten import envelope_code
from sluice.operators.lookup import attach_area
from sluice.operators.validate import ITEMS, VALID, keep_where, parse_envelopes
from sluice.sources.parted import PartedTable
from sluice.sources.tables import spread

#: Sketches keep 2**14 hashes (at most 128 KB): a standard error of 0.8 %.
SKETCH_BITS = 14


def summary_table(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, path, "area_code string, devices binary")


def _days(first: date, last: date) -> list[str]:
    return [(first + timedelta(i)).isoformat() for i in range((last - first).days + 1)]


def summarise_days(records: DataFrame, index: DataFrame, first: date, last: date, table: PartedTable) -> None:
    """Store the summaries of the days from ``first`` to ``last``, replacing earlier ones.

    Only records stamped on these days are read.  A device counts for an area if one of its
    valid envelopes has items there; null keys and codes without an area don't count.
    """
    start, end = F.lit(f"{first}T00:00:00Z"), F.lit(f"{last + timedelta(1)}T00:00:00Z")
    own = records.where((F.col("timestamp") >= start.cast("timestamp")) & (F.col("timestamp") < end.cast("timestamp")))
    parsed = parse_envelopes(spread(own.where(F.col("key").isNotNull())))
    seen = keep_where(parsed, F.col(VALID) & (F.size(ITEMS) > 0), F.xxhash64("key").alias("device"),
                      utc_day("timestamp").alias("day"), envelope_code().alias("country_code"))
    placed = attach_area(seen, "country_code", index).where(F.col("area_code").isNotNull())
    sketches = placed.groupBy(F.col("day").cast("string").alias("part"), "area_code").agg(
        F.theta_sketch_agg("device", SKETCH_BITS).alias("devices"))
    table.publish(dict.fromkeys(_days(first, last), table.write(sketches)))


def area_overlaps(table: PartedTable, first: date | None = None, last: date | None = None) -> DataFrame:
    """area_a, area_b, devices_both and devices_either of every two areas with devices in the span.

    Without ``first`` or ``last`` the span is open on that side.  There is one sketch for each
    area by then, so pairing the areas costs as much as there are rows to return.
    """
    days = [day for day in table.parts() if (first is None or day >= first.isoformat()) and (last is None or day <= last.isoformat())]
    areas = table.read(days).groupBy("area_code").agg(F.theta_union_agg("devices", SKETCH_BITS).alias("devices"))
    a, b = (areas.select(F.col("area_code").alias(f"area_{x}"), F.col("devices").alias(f"devices_{x}")) for x in "ab")
    both = F.theta_intersection("devices_a", "devices_b")
    either = F.theta_union("devices_a", "devices_b", SKETCH_BITS)
    return a.join(b, F.col("area_a") < F.col("area_b")).select(
        "area_a", "area_b", F.theta_sketch_estimate(both).cast("double").alias("devices_both"),
        F.theta_sketch_estimate(either).cast("double").alias("devices_either"))
