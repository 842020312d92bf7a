"""Reports on the area map and its versions, and what each version would do to
the recoded stream.

Reports that compare versions against the stream first count flattened items per
country code (a few hundred rows), then join those counts to the per-version
index, so the stream is read once and never multiplied by the number of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.times import utc_hour
from sluice.operators.asof import assign_version
from sluice.operators.flatten import envelope_code
from sluice.operators.history import merge_versions
from sluice.operators.lookup import attach_area, country_area_index, member_tokens
from sluice.operators.validate import ITEMS, VALID, keep_where
from sluice.plans import common
from sluice.sources.area_map import latest_version
from sluice.streaming.workdir import new_run_dir


def snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of the area map, one row per area."""
    return latest_version(common.area_versions(spark, tables_dir)).select("snapshot_id", "area_code", "members")


def split_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member token of every area of every version, with its position."""
    return member_tokens(common.area_versions(spark, tables_dir))


def country_area_index_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and code: the chosen area and how many areas list the code."""
    return country_area_index(common.area_versions(spark, tables_dir)).select(
        "snapshot_id", "code", "area_code", "n_areas")


def snapshot_versions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version: taken_at, areas, null lists, tokens, codes, overlapping codes."""
    versions = common.area_versions(spark, tables_dir)
    rows = versions.groupBy("snapshot_id").agg(
        F.min("taken_at").alias("taken_at"), F.count(F.lit(1)).alias("areas"),
        F.count_if(F.col("members").isNull()).alias("null_lists"))
    tokens = member_tokens(versions).groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("tokens"))
    codes = country_area_index(versions).groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("codes"), F.count_if(F.col("n_areas") > 1).alias("overlapping_codes"))
    out = rows.join(tokens, "snapshot_id", "left").join(codes, "snapshot_id", "left")
    return out.select("snapshot_id", "taken_at", "areas", "null_lists",
                      F.coalesce("tokens", F.lit(0)).alias("tokens"), F.coalesce("codes", F.lit(0)).alias("codes"),
                      F.coalesce("overlapping_codes", F.lit(0)).alias("overlapping_codes"))


def snapshot_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes claimed by several areas of one version, and the area chosen."""
    tokens = member_tokens(common.area_versions(spark, tables_dir))
    claims = tokens.groupBy("snapshot_id", F.col("token").alias("code")).agg(
        F.array_sort(F.collect_set("area_code")).alias("claimants"))
    return claims.where(F.size("claimants") > 1).withColumn("chosen", F.col("claimants")[0])


def snapshot_member_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member tokens that can never match a clean two-letter country code."""
    tokens = member_tokens(common.area_versions(spark, tables_dir))
    earlier = Window.partitionBy("snapshot_id", "area_code", "token").orderBy("token_index")
    t = F.col("token")
    anomaly = (
        F.when(F.length(t) == 0, "empty")
        .when(F.regexp_like(t, F.lit("\\p{IsWhite_Space}")), "whitespace")
        .when(F.regexp_like(t, F.lit("\\p{Ll}")), "lower_case")
        .when(F.row_number().over(earlier) > 1, "repeated")
        .when(F.regexp_like(t, F.lit("[^A-Z]")), "not_letters")
    )
    flagged = tokens.withColumn("anomaly", anomaly)
    return flagged.where(F.col("anomaly").isNotNull())


def _version_pairs(versions: DataFrame) -> DataFrame:
    """snapshot_id and prev_snapshot_id (next smaller id) for all but the first."""
    ids = versions.select("snapshot_id").distinct()
    prev = F.lag("snapshot_id").over(Window.orderBy("snapshot_id"))
    return ids.select("snapshot_id", prev.alias("prev_snapshot_id")).where(F.col("prev_snapshot_id").isNotNull())


def _paired_areas(versions: DataFrame) -> DataFrame:
    """Per version pair and code listed in either: old_area and new_area."""
    idx = country_area_index(versions).select("snapshot_id", "code", "area_code")
    pairs = _version_pairs(versions)
    new = pairs.join(idx, "snapshot_id").select("snapshot_id", "prev_snapshot_id", "code",
                                                F.col("area_code").alias("new_area"))
    old = pairs.join(idx.withColumnRenamed("snapshot_id", "prev_snapshot_id"), "prev_snapshot_id").select(
        "snapshot_id", "prev_snapshot_id", "code", F.col("area_code").alias("old_area"))
    return new.join(old, ["snapshot_id", "prev_snapshot_id", "code"], "full")


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose chosen area changed from one version to the next."""
    both = _paired_areas(common.area_versions(spark, tables_dir))
    changed = both.where(~F.col("old_area").eqNullSafe(F.col("new_area")))
    change = (F.when(F.col("old_area").isNull(), "added").when(F.col("new_area").isNull(), "removed")
              .otherwise("moved"))
    return changed.select("snapshot_id", "prev_snapshot_id", "code", "old_area", "new_area", change.alias("change"))


def country_area_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code-to-area history with validity intervals, each version merged in turn
    into a stored table."""
    return merge_versions(common.area_versions(spark, tables_dir), new_run_dir(spark, "area_history"))


def code_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened items per pinned country code (null included): code, items."""
    parsed = common.parsed_topic(spark, tables_dir)
    per_record = keep_where(parsed, F.col(VALID), envelope_code().alias("code"), F.size(ITEMS).alias("n"))
    return per_record.groupBy("code").agg(F.sum("n").cast("long").alias("items")).where(F.col("items") > 0)


def area_coverage_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version: the share of all flattened items its index would recode."""
    versions = common.area_versions(spark, tables_dir)
    counts = code_item_counts(spark, tables_dir)
    total = counts.select(F.coalesce(F.sum("items"), F.lit(0))).scalar()
    idx = country_area_index(versions).select("snapshot_id", "code", "area_code")
    hits = idx.join(counts, "code").groupBy("snapshot_id").agg(
        F.sum("items").alias("matched"), F.count_distinct("area_code").alias("areas_used"))
    ids = versions.select("snapshot_id").distinct()
    out = ids.join(hits, "snapshot_id", "left").select(
        "snapshot_id", total.alias("items"), F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("areas_used", F.lit(0)).cast("long").alias("areas_used"))
    return out.select("snapshot_id", "items", "matched", (F.col("matched") / F.col("items")).alias("coverage"),
                      "areas_used")


def recode_changes_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that would change area if each version replaced its predecessor."""
    both = _paired_areas(common.area_versions(spark, tables_dir))
    counts = code_item_counts(spark, tables_dir)
    changed = both.where(~F.col("old_area").eqNullSafe(F.col("new_area"))).join(counts, "code")
    return changed.groupBy("snapshot_id", "old_area", "new_area").agg(F.sum("items").cast("long").alias("items"))


def area_membership_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per UTC hour, version in force and area."""
    parsed = common.parsed_topic(spark, tables_dir)
    versions = common.area_versions(spark, tables_dir)
    per_record = keep_where(parsed, F.col(VALID) & (F.size(ITEMS) > 0), "timestamp",
                            envelope_code().alias("country_code"), F.size(ITEMS).alias("n"))
    dated = assign_version(per_record, "timestamp", versions)
    recoded = attach_area(dated, "country_code", country_area_index(versions), keys=("snapshot_id",))
    return recoded.groupBy(utc_hour("timestamp").alias("hour"), "snapshot_id", "area_code").agg(
        F.sum("n").cast("long").alias("items"))



# Reference SQL (DuckDB dialect) stating what the area-map queries return, used
# by the tests as an independent check.  ``tokens`` splits member lists the way
# the lookup does; ``idx`` is the per-version country-to-area index.
_TOKENS_SQL = r"""
WITH lists AS (
  SELECT snapshot_id, area_code, CASE
      WHEN members IS NULL THEN []::VARCHAR[]
      WHEN members = '' THEN ['']
      WHEN regexp_replace(members, ',+$', '') = '' THEN []::VARCHAR[]
      ELSE string_split(regexp_replace(members, ',+$', ''), ',') END AS toks
  FROM area_snapshots),
positions AS (SELECT snapshot_id, area_code, toks, unnest(range(len(toks))) AS pos FROM lists),
tokens AS (SELECT snapshot_id, area_code, CAST(pos AS INTEGER) AS token_index, toks[pos + 1] AS token FROM positions),
idx AS (SELECT snapshot_id, token AS code, min(area_code) AS area_code, CAST(count(DISTINCT area_code) AS INTEGER)
               AS n_areas
        FROM tokens GROUP BY snapshot_id, token),
pairs AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_snapshot_id
          FROM (SELECT DISTINCT snapshot_id FROM area_snapshots)),
paired AS (
  SELECT coalesce(n.snapshot_id, o.snapshot_id) AS snapshot_id,
         coalesce(n.prev_snapshot_id, o.prev_snapshot_id) AS prev_snapshot_id,
         coalesce(n.code, o.code) AS code, o.area_code AS old_area, n.area_code AS new_area
  FROM (SELECT p.snapshot_id, p.prev_snapshot_id, i.code, i.area_code FROM pairs p JOIN idx i USING (snapshot_id)
        WHERE p.prev_snapshot_id IS NOT NULL) n
  FULL JOIN (SELECT p.snapshot_id, p.prev_snapshot_id, i.code, i.area_code FROM pairs p
             JOIN idx i ON i.snapshot_id = p.prev_snapshot_id) o
    ON n.snapshot_id = o.snapshot_id AND n.code = o.code)
"""

SNAPSHOT_LOAD_SQL = """
SELECT snapshot_id, area_code, members FROM area_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM area_snapshots)"""

SPLIT_MEMBERS_SQL = _TOKENS_SQL + "SELECT snapshot_id, area_code, token_index, token FROM tokens"

COUNTRY_AREA_INDEX_SQL = _TOKENS_SQL + "SELECT snapshot_id, code, area_code, n_areas FROM idx"

SNAPSHOT_VERSIONS_SUMMARY_SQL = _TOKENS_SQL + """
SELECT v.snapshot_id, v.taken_at, v.areas, v.null_lists, coalesce(t.tokens, 0) AS tokens,
       coalesce(c.codes, 0) AS codes, coalesce(c.overlapping_codes, 0) AS overlapping_codes
FROM (SELECT snapshot_id, min(taken_at) AS taken_at, count(*) AS areas,
             count(*) FILTER (WHERE members IS NULL) AS null_lists
      FROM area_snapshots GROUP BY snapshot_id) v
LEFT JOIN (SELECT snapshot_id, count(*) AS tokens FROM tokens GROUP BY snapshot_id) t USING (snapshot_id)
LEFT JOIN (SELECT snapshot_id, count(*) AS codes, count(*) FILTER (WHERE n_areas > 1) AS overlapping_codes
           FROM idx GROUP BY snapshot_id) c USING (snapshot_id)"""

SNAPSHOT_OVERLAPS_SQL = _TOKENS_SQL + """
SELECT snapshot_id, token AS code, list_sort(list(DISTINCT area_code)) AS claimants, min(area_code) AS chosen
FROM tokens GROUP BY snapshot_id, token HAVING count(DISTINCT area_code) > 1"""

SNAPSHOT_DIFF_SQL = _TOKENS_SQL + """
SELECT snapshot_id, prev_snapshot_id, code, old_area, new_area,
       CASE WHEN old_area IS NULL THEN 'added' WHEN new_area IS NULL THEN 'removed' ELSE 'moved' END AS change
FROM paired WHERE old_area IS DISTINCT FROM new_area"""
