"""Column expressions over schemaless JSON records.

A record is kept as ``MAP<STRING, VARIANT>``: every field survives with its JSON
type, an explicit ``null`` stays distinguishable from an absent field, and field
names are case-sensitive map keys.  Everything here is a built-in Spark
expression, so it runs in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,variant>"
ITEMS_TYPE = "array<variant>"

# A JSON string made of the characters U+0000 and U+0001.  JSON has exactly one
# spelling for it (both characters must be written as \u escapes, and their hex
# digits have no letters), so a text that does not contain this spelling cannot
# produce it.  It is appended after the message to prove the parser consumed the
# whole message (see ``parse_single_value``).
_END_MARK_JSON = '"\\u0000\\u0001"'
_END_MARK_VALUE = "\u0000\u0001"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_single_value(text: Column | str) -> Column:
    """Parse ``text`` as exactly one standard JSON value, as a VARIANT.

    Returns null when the text is not valid JSON, holds trailing content after the
    first value, or repeats a key in some object.  ``try_parse_json`` alone stops
    after the first value and ignores what follows, so the text is parsed inside
    ``[text, END]``: the array has exactly two elements, the second being the end
    mark, only when the text is one complete value.  A text that itself spells the
    end mark (never seen in practice) is checked with two plain wrappers instead.
    """
    text = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARK_JSON + "]")))
    parts = wrapped.try_cast(ITEMS_TYPE)


    def only_value(p: Column) -> Column:
        single = (F.size(p) == 2) & (F.get(p, F.lit(1)).try_cast("string") == F.lit(_END_MARK_VALUE))
        return F.when(single, F.get(p, F.lit(0)))

    # Bound as a lambda's variable, the parsed array is computed once for its three uses.
    fast = F.get(F.transform(F.array(parts), only_value), F.lit(0))
    # Exact fallback: "[text]" must hold one element and '{"":text}' must parse;
    # trailing content cannot satisfy both closers.
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast(ITEMS_TYPE)
    in_object = F.try_parse_json(F.concat(F.lit('{"":'), text, F.lit("}")))
    exact = F.when((F.size(in_array) == 1) & in_object.isNotNull(), F.get(in_array, 0))
    return F.when(text.contains(_END_MARK_JSON), exact).otherwise(fast)


def as_record(v: Column | str) -> Column:
    """A VARIANT holding a JSON object as a record map; null for anything else."""
    return _col(v).try_cast(RECORD_TYPE)


def as_items(v: Column | str) -> Column:
    """A VARIANT holding a JSON array as an array of VARIANT; null otherwise."""
    return _col(v).try_cast(ITEMS_TYPE)


def json_type(v: Column | str) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, object, array or null.

    A SQL null (absent field) gives SQL null.
    """
    s = F.schema_of_variant(_col(v))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_json_null(v: Column | str) -> Column:
    """True for a JSON null value, false for any other value, null when absent."""
    return F.is_variant_null(_col(v))


def value_text(v: Column | str) -> Column:
    """A JSON value read as text: a string as it is, other scalars as their JSON
    text (86 gives '86', true gives 'true'), objects and arrays as JSON text.
    JSON null and absence give null."""
    v = _col(v)
    return F.when(~F.is_variant_null(v), v.cast("string"))


def string_value(v: Column | str) -> Column:
    """The value when it is a JSON string, else null."""
    v = _col(v)
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def integer_value(v: Column | str, sql_type: str = "bigint") -> Column:
    """The value when it is a JSON integer (no fraction or exponent), else null."""
    v = _col(v)
    return F.when(F.schema_of_variant(v) == "BIGINT", v.try_cast(sql_type))


def number_value(v: Column | str) -> Column:
    """The value as a double when it is any JSON number, else null."""
    v = _col(v)
    return F.when(json_type(v) == "number", v.try_cast("double"))


def without_nulls(record: Column | str) -> Column:
    """Drop fields whose value is a JSON null or SQL null (top level only)."""
    return F.map_filter(_col(record), lambda k, v: v.isNotNull() & ~F.is_variant_null(v))


def to_json_text(record: Column | str) -> Column:
    """Serialize a record map as JSON object text."""
    return F.to_json(_col(record))
