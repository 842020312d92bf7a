"""Score-sheet loading and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.scores import CORE_SUBJECTS, classify_lines, pivot_students, rejected_lines, typed_scores
from sluice.sources.tables import read_table

SCORE_LINES = "score_lines"


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_lines(read_table(spark, tables_dir, SCORE_LINES))


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_scores(_classified(spark, tables_dir))


def score_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed score table: one row per loaded line."""
    return _scores(spark, tables_dir)


def score_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that could not be loaded, with the reason."""
    return rejected_lines(_classified(spark, tables_dir))


def score_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet: lines, headers, blanks, loaded and rejected."""
    c = _classified(spark, tables_dir)
    k = F.col("kind")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(k == "header").alias("headers"),
        F.count_if(k == "blank").alias("blanks"), F.count_if(k == "loaded").alias("loaded"),
        F.count_if(k == "rejected").alias("rejected"))


def score_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per student with the best score of each core subject."""
    return pivot_students(_scores(spark, tables_dir))


def score_totals_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, students, total, average, min and max score per class."""
    s = _scores(spark, tables_dir)
    return s.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("students"),
        F.sum("score").cast("long").alias("total"), F.avg("score").alias("average"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def score_totals_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, students, total and average per subject."""
    s = _scores(spark, tables_dir)
    return s.groupBy("subject").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("class_id", "name").alias("students"),
        F.sum("score").cast("long").alias("total"), F.avg("score").alias("average"))


def score_rank_in_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students ranked within their class by the total of the core subjects."""
    p = pivot_students(_scores(spark, tables_dir))
    total = sum(F.coalesce(F.col(s), F.lit(0)) for s in CORE_SUBJECTS)
    subjects = sum(F.col(s).isNotNull().cast("int") for s in CORE_SUBJECTS)
    ranked = p.select("class_id", "name", total.cast("int").alias("total"), subjects.cast("int").alias("subjects"))
    w = Window.partitionBy("class_id").orderBy(F.desc("total"))
    return ranked.withColumn("rank", F.rank().over(w).cast("int"))


def score_gender_subject_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation of score by gender and subject."""
    s = _scores(spark, tables_dir)
    return s.groupBy("gender", "subject").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("average"), F.stddev_pop("score").alias("stddev"))


def score_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with several rows for one subject, and whether the scores differ."""
    s = _scores(spark, tables_dir)
    g = s.groupBy("class_id", "name", "subject").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("score").alias("distinct_scores"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    return g.where(F.col("rows") > 1).select(
        "class_id", "name", "subject", "rows", "distinct_scores",
        (F.col("distinct_scores") > 1).alias("conflict"), "min_score", "max_score")


def score_subject_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles (linear interpolation) of score per class and subject."""
    s = _scores(spark, tables_dir)
    q = F.percentile(F.col("score"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    g = s.groupBy("class_id", "subject").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select("class_id", "subject", "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


def score_missing_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students lacking a loaded score in a core subject."""
    s = _scores(spark, tables_dir)
    have = s.groupBy("class_id", "name").agg(
        *[F.count_if(F.col("subject") == subj).alias(subj) for subj in CORE_SUBJECTS])
    missing = F.filter(F.array(*[F.when(F.col(subj) == 0, F.lit(subj)) for subj in CORE_SUBJECTS]),
                       lambda x: x.isNotNull())
    return have.select("class_id", "name", F.explode(missing).alias("subject"))


# Reference SQL (DuckDB dialect) stating what the score queries return, used by
# the tests as an independent check.  Lines are cleaned and tokenized, then
# classified, in the common table ``scored``.
_SCORED_SQL = r"""
WITH tokenized AS (
  SELECT file_name, line_no, value,
         regexp_extract_all(regexp_replace(regexp_replace(value, '^' || chr(65279), ''), chr(13) || '$', ''),
                            '[^ \t]+') AS t
  FROM score_lines),
scored AS (
  SELECT *, CASE
      WHEN len(t) = 0 THEN 'blank'
      WHEN t = ['class', 'name', 'age', 'gender', 'subject', 'score'] THEN 'header'
      WHEN len(t) = 6 AND regexp_full_match(t[1], '[0-9]+') AND regexp_full_match(t[3], '[0-9]+')
           AND regexp_full_match(t[6], '[0-9]+') THEN 'loaded'
      ELSE 'rejected' END AS kind
  FROM tokenized),
loaded AS (
  SELECT file_name, line_no, TRY_CAST(t[1] AS INTEGER) AS class_id, t[2] AS name, TRY_CAST(t[3] AS INTEGER) AS age,
         t[4] AS gender, t[5] AS subject, TRY_CAST(t[6] AS INTEGER) AS score
  FROM scored WHERE kind = 'loaded'),
students AS (
  SELECT class_id, name, min(age) AS age, min(gender) AS gender,
         max(score) FILTER (WHERE subject = 'chinese') AS chinese,
         max(score) FILTER (WHERE subject = 'math') AS math,
         max(score) FILTER (WHERE subject = 'english') AS english,
         count(*) FILTER (WHERE subject = 'chinese') AS n_chinese,
         count(*) FILTER (WHERE subject = 'math') AS n_math,
         count(*) FILTER (WHERE subject = 'english') AS n_english
  FROM loaded GROUP BY class_id, name)
"""

SCORE_TABLE_LOAD_SQL = _SCORED_SQL + "SELECT * FROM loaded"

SCORE_LINE_REJECTS_SQL = _SCORED_SQL + """
SELECT file_name, line_no, value,
       CASE WHEN len(t) <> 6 THEN 'token_count' ELSE 'not_integer' END AS reason
FROM scored WHERE kind = 'rejected'"""

SCORE_LOAD_AUDIT_SQL = _SCORED_SQL + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'blank') AS blanks, count(*) FILTER (WHERE kind = 'loaded') AS loaded,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected
FROM scored GROUP BY file_name"""

SCORE_PIVOT_SQL = _SCORED_SQL + "SELECT class_id, name, age, gender, chinese, math, english FROM students"

SCORE_TOTALS_BY_CLASS_SQL = _SCORED_SQL + """
SELECT class_id, count(*) AS rows, count(DISTINCT name) AS students, sum(score) AS total,
       sum(score) / count(*) AS average, min(score) AS min_score, max(score) AS max_score
FROM loaded GROUP BY class_id"""

SCORE_TOTALS_BY_SUBJECT_SQL = _SCORED_SQL + """
SELECT subject, count(*) AS rows, count(DISTINCT (class_id, name)) AS students, sum(score) AS total,
       sum(score) / count(*) AS average
FROM loaded GROUP BY subject"""

SCORE_RANK_IN_CLASS_SQL = _SCORED_SQL + """
SELECT class_id, name, total, subjects,
       CAST(rank() OVER (PARTITION BY class_id ORDER BY total DESC) AS INTEGER) AS rank
FROM (SELECT class_id, name,
             CAST(coalesce(chinese, 0) + coalesce(math, 0) + coalesce(english, 0) AS INTEGER) AS total,
             CAST((chinese IS NOT NULL)::INT + (math IS NOT NULL)::INT + (english IS NOT NULL)::INT AS INTEGER)
               AS subjects
      FROM students)"""

SCORE_GENDER_SUBJECT_AVG_SQL = _SCORED_SQL + """
SELECT gender, subject, count(*) AS rows, avg(score) AS average, stddev_pop(score) AS stddev
FROM loaded GROUP BY gender, subject"""

SCORE_CONFLICTS_SQL = _SCORED_SQL + """
SELECT class_id, name, subject, count(*) AS rows, count(DISTINCT score) AS distinct_scores,
       count(DISTINCT score) > 1 AS conflict, min(score) AS min_score, max(score) AS max_score
FROM loaded GROUP BY class_id, name, subject HAVING count(*) > 1"""

SCORE_SUBJECT_PERCENTILES_SQL = _SCORED_SQL + """
SELECT class_id, subject, count(*) AS rows, quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50,
       quantile_cont(score, 0.75) AS p75
FROM loaded GROUP BY class_id, subject"""

SCORE_MISSING_SUBJECTS_SQL = _SCORED_SQL + """
SELECT class_id, name, 'chinese' AS subject FROM students WHERE n_chinese = 0
UNION ALL SELECT class_id, name, 'math' FROM students WHERE n_math = 0
UNION ALL SELECT class_id, name, 'english' FROM students WHERE n_english = 0"""
