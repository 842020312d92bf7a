"""Recoding flattened records to areas and writing them as messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.json import to_json_text, without_nulls
from sluice.operators.flatten import COUNTRY
from sluice.operators.lookup import attach_area


def recode_record(record: Column, area: Column) -> Column:
    """``record`` with countryCode replaced by ``area`` (null when unmatched)."""
    rest = F.map_filter(record, lambda k, v: k != COUNTRY)
    return F.map_concat(rest, F.create_map(F.lit(COUNTRY), area.cast("variant")))


def output_message(record: Column) -> Column:
    """JSON object text of a record, top-level null fields left out."""
    return to_json_text(without_nulls(record))


def recode(flat: DataFrame, index: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``area_code`` to flattened rows and recode their records.

    ``flat`` has ``country_code`` and ``record`` (see ``flatten_envelopes``);
    ``index`` is one version's country-to-area index, or several versions when
    ``keys=("snapshot_id",)``.  Row count is unchanged.
    """
    joined = attach_area(flat, "country_code", index, keys=keys)
    return joined.withColumn("record", recode_record(F.col("record"), F.col("area_code")))
