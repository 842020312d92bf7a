"""Inputs shared by the jobs: parsed topic records, flattened items, area index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.flatten import flatten_envelopes
from sluice.operators.lookup import country_area_index
from sluice.operators.recode import recode
from sluice.operators.typed import typed_columns
from sluice.operators.validate import classify_messages, parse_envelopes
from sluice.sources.area_map import latest_version
from sluice.sources.tables import read_table, spread

TOPIC = "topic_messages"
AREA_MAP = "area_snapshots"


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC)


def spread_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records spread over the cores for parsing (see ``spread``)."""
    return spread(topic(spark, tables_dir))


def area_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AREA_MAP)


def parsed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with ``envelope``, ``items`` and ``is_valid``."""
    return parse_envelopes(spread_topic(spark, tables_dir))


def classified_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with the parse and a ``status``."""
    return classify_messages(spread_topic(spark, tables_dir))


def latest_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-to-area index of the newest map version."""
    return country_area_index(latest_version(area_versions(spark, tables_dir)))


def flat_items(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Flattened records: partition, offset, ``keep``, item_index, country_code, record."""
    return flatten_envelopes(parsed_topic(spark, tables_dir), "partition", "offset", *keep)


def recoded_items(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Flattened records recoded with the newest map: adds ``area_code`` and
    replaces countryCode in ``record``."""
    return recode(flat_items(spark, tables_dir, *keep), latest_index(spark, tables_dir))


def typed_items(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Typed projection of recoded records (partition, offset, item_index, ``keep``,
    id, type, sku, source, qty, price, area_code, event_time)."""
    rec = recoded_items(spark, tables_dir, *keep)
    return rec.select("partition", "offset", "item_index", *keep, *typed_columns(F.col("record")))
