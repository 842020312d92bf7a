"""Score and area-map queries against their DuckDB reference SQL."""

import math
import os
from collections import Counter

import duckdb
import pytest

from sluice.plans import area_map, scores

CASES = [
    (scores.score_table_load, scores.SCORE_TABLE_LOAD_SQL),
    (scores.score_line_rejects, scores.SCORE_LINE_REJECTS_SQL),
    (scores.score_load_audit, scores.SCORE_LOAD_AUDIT_SQL),
    (scores.score_pivot, scores.SCORE_PIVOT_SQL),
    (scores.score_totals_by_class, scores.SCORE_TOTALS_BY_CLASS_SQL),
    (scores.score_totals_by_subject, scores.SCORE_TOTALS_BY_SUBJECT_SQL),
    (scores.score_rank_in_class, scores.SCORE_RANK_IN_CLASS_SQL),
    (scores.score_gender_subject_avg, scores.SCORE_GENDER_SUBJECT_AVG_SQL),
    (scores.score_conflicts, scores.SCORE_CONFLICTS_SQL),
    (scores.score_subject_percentiles, scores.SCORE_SUBJECT_PERCENTILES_SQL),
    (scores.score_missing_subjects, scores.SCORE_MISSING_SUBJECTS_SQL),
    (area_map.snapshot_load, area_map.SNAPSHOT_LOAD_SQL),
    (area_map.split_members, area_map.SPLIT_MEMBERS_SQL),
    (area_map.country_area_index_report, area_map.COUNTRY_AREA_INDEX_SQL),
    (area_map.snapshot_versions_summary, area_map.SNAPSHOT_VERSIONS_SUMMARY_SQL),
    (area_map.snapshot_overlaps, area_map.SNAPSHOT_OVERLAPS_SQL),
    (area_map.snapshot_diff, area_map.SNAPSHOT_DIFF_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, query, sql):
    tables = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("score_lines", "area_snapshots"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    want = con.execute(sql).fetchall()
    got = query(spark, tables)
    assert _rows(tuple(r) for r in got.collect()) == _rows(want)
