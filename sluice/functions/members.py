"""Splitting an area's comma-separated member list into country tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_member_list(members: Column | str) -> Column:
    """Split on commas the way the recode's lookup does, as ARRAY<STRING>.

    Tokens are neither trimmed nor case-folded.  Trailing empty tokens are
    dropped, except that an empty string gives one empty token; a list of commas
    only gives no token, and a null list gives an empty array (it matches
    nothing).  Spark's ``split`` keeps trailing empty tokens, so trailing commas
    are removed first.  Examples: 'A,,B,' gives ['A', '', 'B']; ',,' gives [].
    """
    m = F.col(members) if isinstance(members, str) else members
    stripped = F.regexp_replace(m, ",+\\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(m.isNull(), empty)
        .when(m == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, ",", -1))
    )
