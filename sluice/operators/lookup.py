"""The reverse lookup: country code to the area whose member list contains it.

The lookup is list membership, which Catalyst cannot plan as an equi-join.  The
map is therefore first inverted into a country-to-area index (one row per
version and code), and records are left-joined to it on equality.  A code listed
by several areas of one version gets the smallest area_code (code point order).

Spark broadcasts the index if its size in bytes allows it.  A larger index falls
back to a shuffled join, where adaptive execution splits the hot code partitions
(one code may carry a third of all records).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.members import split_member_list


def member_tokens(versions: DataFrame) -> DataFrame:
    """One row per member token: snapshot_id, area_code, token_index, token."""
    return versions.select(
        "snapshot_id",
        "area_code",
        F.posexplode(split_member_list("members")).alias("token_index", "token"),
    ).withColumn("token_index", F.col("token_index").cast("int"))


def country_area_index(versions: DataFrame) -> DataFrame:
    """Per version and distinct token: code, chosen area_code (smallest listing
    it) and n_areas (distinct areas listing it)."""
    return (
        member_tokens(versions)
        .groupBy("snapshot_id", F.col("token").alias("code"))
        .agg(F.min("area_code").alias("area_code"),
             F.count_distinct("area_code").cast("int").alias("n_areas"))
    )


def attach_area(df: DataFrame, code: Column | str, index: DataFrame,
                area_name: str = "area_code", keys: tuple[str, ...] = ()) -> DataFrame:
    """Left-join ``df`` to one version's ``index`` on ``code``: adds ``area_name``.

    Exactly one output row per input row (the index is unique on its keys).
    ``keys`` are extra equality columns present in both (``snapshot_id`` when
    several versions are joined at once).  A null code matches nothing.
    """
    code_col = F.col(code) if isinstance(code, str) else code
    idx = index.select(*keys, F.col("code").alias("_lookup_code"), F.col("area_code").alias(area_name))
    cond = code_col == F.col("_lookup_code")
    left = df.alias("_l")
    for k in keys:
        cond = cond & (F.col(f"_l.{k}") == idx[k])
    joined = left.join(idx, cond, "left")
    return joined.select("_l.*", area_name)
