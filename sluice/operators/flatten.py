"""Flattening: one record per item, laid over its envelope.

The overlay is one level deep.  A field present in the item wins even when its
value is null; an absent field is inherited from the envelope; nested objects are
replaced whole; names are case-sensitive (``Data`` and ``Type`` are ordinary
fields).  Every ``data`` field is removed, and ``countryCode`` is pinned to the
envelope's code as text (or null), whatever the item held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.json import value_text
from sluice.operators.validate import ENVELOPE, ITEMS, VALID

DATA = "data"
COUNTRY = "countryCode"


def envelope_code(envelope: Column | str = ENVELOPE) -> Column:
    """The envelope's top-level countryCode as text (86 gives '86'); null when
    null or absent."""
    env = F.col(envelope) if isinstance(envelope, str) else envelope
    return value_text(env[COUNTRY])


def explode_items(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per item of each valid envelope: ``keep`` columns, ``envelope``,
    ``item_index`` (0-based) and ``item`` (record map).

    Empty arrays give no row; equal items each give a row.  Invalid messages
    give no row: the check sits inside the generator, so the parse is not
    repeated by a pushed-down filter.
    """
    return parsed.select(
        *keep,
        ENVELOPE,
        F.posexplode(F.when(F.col(VALID), F.col(ITEMS))).alias("item_index", "item"),
    ).withColumn("item_index", F.col("item_index").cast("int"))


def overlay(envelope: Column, item: Column, code: Column) -> Column:
    """The merged record map: envelope fields the item lacks, then the item's
    fields, without ``data``, with ``countryCode`` set to ``code`` (text)."""
    inherited = F.map_filter(
        envelope, lambda k, v: ~F.map_contains_key(item, k) & (k != DATA) & (k != COUNTRY)
    )
    own = F.map_filter(item, lambda k, v: (k != DATA) & (k != COUNTRY))
    pinned = F.create_map(F.lit(COUNTRY), code.cast("variant"))
    return F.map_concat(inherited, own, pinned)


def flatten_envelopes(parsed: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, ``item_index``, ``country_code`` (the pinned text) and
    ``record`` (the merged map) for every item of every valid envelope."""
    items = explode_items(parsed, *keep)
    code = envelope_code(F.col(ENVELOPE))
    return items.select(
        *keep,
        "item_index",
        code.alias("country_code"),
        overlay(F.col(ENVELOPE), F.col("item"), code).alias("record"),
    )
