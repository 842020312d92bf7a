"""Message validation: parse each message once and judge it.

A message is a *valid envelope* when it is one standard JSON object, no object in
it repeats a key, and it has a top-level ``data`` array whose elements are all
objects.  Otherwise its status is the first reason that applies:

``null_value``, ``bad_utf8``, ``bad_json`` (not exactly one JSON value, or not an
object), ``duplicate_key``, ``no_data`` (no key exactly ``data``),
``data_not_array`` (JSON null included), ``bad_item`` (an element that is not an
object, null included), else ``ok``.

The parse happens once, in a projection.  Downstream steps select rows inside a
generator (``posexplode(when(valid, items))``) rather than with a ``where``: a
filter on a parsed column is pushed below the projection and would run the parse
a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.json import as_items, as_record, parse_single_value
from sluice.functions.strict_json import refusal_reason_col
from sluice.functions.text import raw_text

OK = "ok"
STATUSES = ["null_value", "bad_utf8", "bad_json", "duplicate_key", "no_data",
            "data_not_array", "bad_item", OK]

# Columns added by parse_envelopes.
TEXT, PARSED, ENVELOPE, ITEMS, VALID = "_text", "_parsed", "envelope", "items", "is_valid"
_ARRAY, _OBJECTS = "_data_array", "_data_objects"


def parse_envelopes(df: DataFrame, value: str = "value", binary: bool = True) -> DataFrame:
    """Add ``envelope`` (record map), ``items`` (array of record maps, null unless
    valid) and ``is_valid`` to every row, parsing each message once.

    ``value`` holds the message as bytes (``binary=True``) or text.
    """
    text = raw_text(value) if binary else F.col(value)
    # One projection per step, each reading the previous step's column, so every
    # cast of the parsed value is computed once per row.
    staged = df.withColumn(TEXT, text).withColumn(PARSED, parse_single_value(F.col(TEXT)))
    staged = staged.withColumn(ENVELOPE, as_record(PARSED))
    staged = staged.withColumn(_ARRAY, as_items(F.col(ENVELOPE)["data"]))
    staged = staged.withColumn(_OBJECTS, F.transform(_ARRAY, lambda x: as_record(x)))
    valid = (
        F.col(value).isNotNull()
        & F.coalesce(F.is_valid_utf8(F.col(TEXT)), F.lit(False))
        & F.col(ENVELOPE).isNotNull()
        & F.coalesce(F.map_contains_key(ENVELOPE, "data"), F.lit(False))
        & F.col(_ARRAY).isNotNull()
        & F.forall(_OBJECTS, lambda o: o.isNotNull())
    )
    staged = staged.withColumn(VALID, F.coalesce(valid, F.lit(False)))
    return staged.withColumn(ITEMS, F.when(F.col(VALID), F.col(_OBJECTS))).drop(_OBJECTS)


def status_column(value: str = "value") -> Column:
    """The status of a row of :func:`parse_envelopes` (see module docstring).

    Only texts the JVM parser refused reach the Python helper that tells bad
    JSON from a repeated key; all other rows pass it a null.
    """
    utf8 = F.is_valid_utf8(F.col(TEXT))
    refused = F.col(value).isNotNull() & utf8 & F.col(PARSED).isNull()
    env = F.col(ENVELOPE)
    return (
        F.when(F.col(value).isNull(), "null_value")
        .when(~utf8, "bad_utf8")
        .when(refused, refusal_reason_col(F.when(refused, F.col(TEXT))))
        .when(env.isNull(), "bad_json")
        .when(~F.map_contains_key(env, "data"), "no_data")
        .when(F.col(_ARRAY).isNull(), "data_not_array")
        .when(~F.col(VALID), "bad_item")
        .otherwise(OK)
    )


def classify_messages(df: DataFrame, value: str = "value", binary: bool = True) -> DataFrame:
    """:func:`parse_envelopes` plus a ``status`` column."""
    parsed = parse_envelopes(df, value, binary)
    return parsed.withColumn("status", status_column(value))


def batch_columns(classified: DataFrame) -> DataFrame:
    """What a batch needs for its messages and rejects: the raw bytes stay for rejects only."""
    raw = {c: F.when(F.col("status") != OK, F.col(c)).alias(c) for c in ("key", "value")}
    places = [raw.get(c, F.col(c)) for c in ("topic", "partition", "offset", "timestamp", "key", "value")]
    return classified.select(*places, ENVELOPE, ITEMS, VALID, "status")


def select_valid(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Project ``cols`` for valid envelopes only, without a pushed-down filter.

    The rows are emitted by a generator over a zero- or one-element array, which
    the optimizer cannot move below the parse.
    """
    return keep_where(df, F.col(VALID), *cols)


def keep_where(df: DataFrame, condition: Column, *cols: Column | str) -> DataFrame:
    """Rows where ``condition`` holds, projected to ``cols``, as a generator.

    Use instead of ``where`` when the condition reads a parsed column.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*exprs)))))
