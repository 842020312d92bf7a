"""Compare two tables of JSON messages as multisets, whatever their order and spelling."""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A string, or a number written with an exponent.
_TOKENS = re.compile(r'"(?:[^"\\]|\\.)*"|-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]+', re.DOTALL)
#: A string, minus zero, or a whole number written with a fraction.
_STRING_OR_WHOLE = r'("(?:[^"\\]|\\.)*+")|-?(0)\.0(?![0-9eE])|(-?[0-9]+)\.0(?![0-9eE])'


def _plain_number(token: re.Match) -> str:
    if token[0].startswith('"'):
        return token[0]
    return format(Decimal(token[0]).normalize() + 0, "f")


@F.pandas_udf(StringType())
def _without_exponents(texts: pd.Series) -> pd.Series:
    """Numbers written with an exponent as plain numbers; null stays null."""
    return texts.map(lambda text: _TOKENS.sub(_plain_number, text), na_action="ignore")


def _sorted_json(text: Column | str) -> Column:
    """JSON text with sorted keys, no white space, and whole numbers without a fraction."""

    def whole(value: Column) -> Column:
        return F.when(value.contains(".0"), F.regexp_replace(value, _STRING_OR_WHOLE, "$1$2$3")).otherwise(value)

    # Bound as a lambda's variable, the text is parsed once for its three uses.
    return F.get(F.transform(F.array(F.to_json(F.parse_json(text))), whole), F.lit(0))


def _plain_numbers(value: Column | str) -> Column:
    """JSON text of :func:`_sorted_json` without exponents; texts without any skip Python."""
    value = F.col(value) if isinstance(value, str) else value
    odd = F.regexp_like(value, F.lit("[0-9]E-?[0-9]"))
    return F.coalesce(_without_exponents(F.when(odd, value)), value)


def canonical_json(text: Column | str) -> Column:
    """One spelling for equal JSON values: sorted keys, no white space, plain numbers.

    Spark's VARIANT sorts the keys and shortens decimals.  What it holds as a double, numbers
    that were written with an exponent, is written out here.
    """
    return _plain_numbers(_sorted_json(text))


def message_differences(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Each distinct message that the two sides hold a different number of times.

    Both have ``value``, a JSON text; messages are equal if they are as parsed JSON.  Returns
    value (in canonical spelling), expected and published, 0 if a side lacks it.  Each side is
    read once, and texts that are spelled alike are counted first, so that each is parsed once.
    """
    sides = expected.select("value", F.lit(True).alias("is_expected")).union(published.select("value", F.lit(False)))
    spellings = sides.groupBy("value").agg(
        F.count(F.when(F.col("is_expected"), F.col("value"))).alias("expected"),
        F.count(F.when(~F.col("is_expected"), F.col("value"))).alias("published"),
    )
    # one projection per step, so that the second one finds the parsed text ready
    messages = spellings.withColumn("value", _sorted_json("value")).withColumn("value", _plain_numbers("value"))
    counts = messages.groupBy("value").agg(F.sum("expected").alias("expected"), F.sum("published").alias("published"))
    return counts.where("expected <> published")
