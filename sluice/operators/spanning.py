"""Messages spread over several lines of a landed file.

A JSON object may be printed over many lines.  Read from the top, a file gives one message
for each line that begins a JSON object, alone or with as few following lines as it needs;
a line that begins none is malformed.  Two valid objects are nested or apart, never
crossed, so the messages are the outermost objects, and no file has to be read in one go:

* Lines that are whole objects are found on their own.  Only the other ("loose") lines,
  a small part of most files, take part in the search for longer messages.
* A JSON string can't contain a line break, so each line's brackets can be read by
  themselves.  Their running sum gives the depth at which a line begins; an object ends
  where that depth is reached again.
* Between two lines of one object there is a comma, a colon or a bracket.  Where it is
  missing, no message passes, which keeps the search short after a truncated line.

Every candidate is then parsed, so these rules only have to find all true messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.landed import CLEAN, judge_lines
from sluice.operators.validate import classify_messages, keep_where

STRINGS = r'"(?:[^"\\]++|\\.)*+"'
JSON_SPACE = " \t\r\n"


def _is_object(status: Column) -> Column:
    """True for the statuses of texts that are exactly one JSON object, repeated keys allowed."""
    return ~status.isin("blank", "bad_json", "bad_utf8", "null_value")


def line_kinds(lines: DataFrame) -> DataFrame:
    """file_name, line_no, text (cleaned), kind: 'object', 'loose' or 'blank'."""
    status = F.col("status")
    kind = F.when(status == "blank", "blank").when(_is_object(status), "object").otherwise("loose")
    return judge_lines(lines).select("file_name", "line_no", F.col(CLEAN).alias("text"), kind.alias("kind"))


def _brackets(text: Column) -> Column:
    """closes (brackets closed that the line didn't open), opens (those it leaves open) and
    torn (a string doesn't end)."""
    bare = F.regexp_replace(text, STRINGS, "")
    marks = F.split(F.regexp_replace(bare, r"[^{}\[\]]", ""), "")
    start = F.struct(F.lit(0).alias("closes"), F.lit(0).alias("opens"))

    def step(seen: Column, mark: Column) -> Column:
        up, down = mark.isin("{", "["), mark.isin("}", "]")
        return F.struct(
            (seen["closes"] + F.when(down & (seen["opens"] == 0), 1).otherwise(0)).alias("closes"),
            F.when(up, seen["opens"] + 1).when(down, F.greatest(seen["opens"] - 1, F.lit(0)))
            .otherwise(seen["opens"]).alias("opens"),
        )

    return F.aggregate(marks, start, step).withField("torn", bare.contains('"'))


def _passable(before: Column, after: Column) -> Column:
    """Whether one JSON value can go on from a line ending in ``before`` to one beginning with ``after``."""
    return before.isin(*",:{[") | after.isin(*",:}]")


def message_candidates(kinds: DataFrame) -> DataFrame:
    """file_name, line_no, last_line_no of every stretch of lines that may be one object."""
    trimmed = F.btrim("text", F.lit(JSON_SPACE))
    loose = kinds.where("kind <> 'object'").select(
        "file_name", "line_no", (F.col("kind") == "blank").alias("blank"),
        F.left(trimmed, F.lit(1)).alias("head"), F.right(trimmed, F.lit(1)).alias("tail"),
        _brackets(F.col("text")).alias("b"),
    ).select("file_name", "line_no", "blank", "head", "tail", "b.*")
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    # Lines are numbered without the blank ones, so a gap between loose lines tells how
    # many whole objects lie there; two in a row can't be parts of one message.
    filled = loose.withColumn("place", F.col("line_no") - F.count_if("blank").over(in_file)).where("NOT blank")
    gap = F.col("place") - F.lag("place").over(in_file) - 1
    tail, torn = F.lag("tail").over(in_file), F.lag("torn").over(in_file)
    passes = (F.when(gap == 0, _passable(tail, F.col("head")))
              .when(gap == 1, _passable(tail, F.lit("{")) & _passable(F.lit("}"), F.col("head")))
              .otherwise(False)) & ~F.col("torn") & ~torn
    parts = filled.withColumn("starts", ~F.coalesce(passes, F.lit(False)))
    parts = parts.withColumn("part", F.count_if("starts").over(in_file))
    in_part = Window.partitionBy("file_name", "part").orderBy("line_no")
    levels = parts.withColumn("after", F.sum(F.col("opens") - F.col("closes")).over(in_part))
    levels = levels.withColumn("before", F.col("after") - F.col("opens") + F.col("closes"))
    begins = (F.col("head") == "{") & (F.col("opens") > 0) & (F.col("closes") == 0)
    # A line returns to every level whose bracket it closes; an object may end at the last of them.
    ends = F.transform(F.sequence(F.lit(1), "closes"), lambda i: F.struct(
        (F.col("before") - i).alias("level"), F.lit(False).alias("begins"),
        ((i == F.col("closes")) & (F.col("opens") == 0) & (F.col("tail") == "}")).alias("ends")))
    begin = F.array(F.struct(F.col("before").alias("level"), F.lit(True).alias("begins"), F.lit(False).alias("ends")))
    events = levels.select("file_name", "part", "line_no", F.inline(
        F.when(begins, begin).when(F.col("closes") > 0, ends)))
    at_level = Window.partitionBy("file_name", "part", "level").orderBy("line_no")
    paired = events.withColumn("last_line_no", F.when(F.lead("ends").over(at_level), F.lead("line_no").over(at_level)))
    return paired.where("begins AND last_line_no IS NOT NULL").select("file_name", "line_no", "last_line_no")


def _lines_of(spans: DataFrame) -> DataFrame:
    """One row for each line of each span, its number in ``at``."""
    return spans.withColumn("at", F.explode(F.sequence("line_no", "last_line_no")))


def join_messages(kinds: DataFrame) -> DataFrame:
    """The messages of more than one line: file_name, line_no, last_line_no, text."""
    texts = kinds.select("file_name", F.col("line_no").alias("at"), "text")
    joined = _lines_of(message_candidates(kinds)).join(texts, ["file_name", "at"])
    pieces = F.array_sort(F.collect_list(F.struct("at", "text")))
    whole = joined.groupBy("file_name", "line_no", "last_line_no").agg(F.array_join(pieces["text"], "\n").alias("value"))
    judged = classify_messages(whole, binary=False)
    objects = keep_where(judged, _is_object(F.col("status")), "file_name", "line_no", "last_line_no", F.col("value").alias("text"))
    earlier = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    reach = objects.withColumn("reach", F.max("last_line_no").over(earlier))
    return reach.where("reach IS NULL OR reach < line_no").drop("reach")


def split_messages(kinds: DataFrame, long_messages: DataFrame) -> DataFrame:
    """Every message and every line that belongs to none.

    ``kinds`` is what ``line_kinds`` gives and ``long_messages`` what ``join_messages`` finds
    in it.  Returns file_name, line_no, last_line_no, text and is_message; blank lines go.
    """
    used = _lines_of(long_messages).select("file_name", F.col("at").alias("line_no"))
    single = kinds.where("kind <> 'blank'").join(used, ["file_name", "line_no"], "left_anti").select(
        "file_name", "line_no", F.col("line_no").alias("last_line_no"), "text", (F.col("kind") == "object").alias("is_message"))
    return single.unionByName(long_messages.withColumn("is_message", F.lit(True)))
