"""Byte and line-level text expressions: UTF-8 decoding and line cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_text(b: Column | str) -> Column:
    """Bytes reinterpreted as a string without validation (invalid bytes kept).

    ``decode(b, 'UTF-8')`` raises on invalid bytes; a cast copies them, and
    ``is_valid_utf8`` / ``make_valid_utf8`` then judge or repair the result.
    """
    return _col(b).cast("string")


def utf8_or_null(b: Column | str) -> Column:
    """Bytes decoded as UTF-8; null when null or not valid UTF-8."""
    t = raw_text(b)
    return F.when(F.is_valid_utf8(t), t)


def utf8_replacing(b: Column | str) -> Column:
    """Bytes decoded as UTF-8 with each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw_text(b))


def strip_line_ends(line: Column | str, drop_bom: Column | bool = True) -> Column:
    """Remove a leading byte-order mark (when ``drop_bom``) and one trailing CR."""
    no_cr = F.regexp_replace(_col(line), "\r\\z", "")
    if isinstance(drop_bom, bool):
        return F.regexp_replace(no_cr, "\\A" + BOM, "") if drop_bom else no_cr
    return F.when(drop_bom, F.regexp_replace(no_cr, "\\A" + BOM, "")).otherwise(no_cr)


def is_blank(text: Column | str) -> Column:
    """True when the text holds only white space (or nothing)."""
    return F.regexp_like(_col(text), F.lit("\\A\\s*\\z"))
