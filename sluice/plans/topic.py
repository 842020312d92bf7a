"""The topic transform, step by step, as batch DataFrames.

Each step is also what the continuous job does per micro-batch: decode, validate,
flatten, look up the area, recode and serialize.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import json_type, value_text
from sluice.operators.flatten import COUNTRY, envelope_code, explode_items
from sluice.operators.recode import output_message
from sluice.operators.validate import ENVELOPE, ITEMS, OK, keep_where, select_valid
from sluice.plans import common
from sluice.sources.topic import decode_records


def message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every topic record: 'ok' or the first reason it is malformed."""
    return common.classified_topic(spark, tables_dir).select("partition", "offset", "status")


def topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with key and value decoded as UTF-8 and invalid values flagged."""
    return decode_records(common.topic(spark, tables_dir))


def json_country_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid envelope's countryCode as text, the key of the area lookup."""
    parsed = common.parsed_topic(spark, tables_dir)
    return select_valid(parsed, "partition", "offset", envelope_code().alias("country_code"))


def item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each envelope's data array (n_items) and how many elements are
    objects (n_objects), for records that parse as JSON objects."""
    parsed = common.classified_topic(spark, tables_dir)
    arr = F.col(ENVELOPE)["data"].try_cast("array<variant>")
    n_items = F.size(arr)
    n_objects = F.size(F.filter(arr, lambda x: x.try_cast("map<string,variant>").isNotNull()))
    has_object = F.col("status").isin(OK, "no_data", "data_not_array", "bad_item")
    return keep_where(
        parsed,
        has_object,
        "partition",
        "offset",
        F.when(arr.isNotNull(), n_items).cast("int").alias("n_items"),
        F.when(arr.isNotNull(), n_objects).cast("int").alias("n_objects"),
    )


def explode_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of each valid envelope, with its position and JSON text."""
    items = explode_items(common.parsed_topic(spark, tables_dir), "partition", "offset")
    return items.select("partition", "offset", "item_index", F.to_json("item").alias("item"))


def flatten_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records after the overlay, before the area lookup, as JSON text (nulls kept)."""
    flat = common.flat_items(spark, tables_dir)
    return flat.select("partition", "offset", "item_index", F.to_json("record").alias("record"))


def reverse_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flattened record's pinned code and the area the newest map gives it."""
    rec = common.recoded_items(spark, tables_dir)
    return rec.select("partition", "offset", "item_index", "country_code", "area_code")


def etl_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output messages of the whole transform over the topic, newest map."""
    rec = common.recoded_items(spark, tables_dir)
    return rec.select(output_message(F.col("record")).alias("value"))


def etl_typed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output messages as typed columns, keyed by source record and item."""
    return common.typed_items(spark, tables_dir)


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed record with its reason and raw bytes, for replay."""
    parsed = common.classified_topic(spark, tables_dir)
    return keep_where(parsed, F.col("status") != OK,
                      "topic", "partition", "offset", "timestamp", "status", "key", "value")


def overlay_field_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each field of each flattened record came from: item, envelope or
    pinned (countryCode)."""
    items = explode_items(common.parsed_topic(spark, tables_dir), "partition", "offset")
    env_keys = F.filter(F.map_keys(ENVELOPE), lambda k: (k != "data") & (k != COUNTRY))
    item_keys = F.filter(F.map_keys("item"), lambda k: (k != "data") & (k != COUNTRY))
    inherited = F.filter(env_keys, lambda k: ~F.array_contains(item_keys, k))

    def tag(keys, origin):
        return F.transform(keys, lambda k: F.struct(k.alias("field"), F.lit(origin).alias("origin")))

    fields = F.concat(tag(item_keys, "item"), tag(inherited, "envelope"),
                      F.array(F.struct(F.lit(COUNTRY).alias("field"), F.lit("pinned").alias("origin"))))
    return items.select("partition", "offset", "item_index", F.inline(fields))


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each field name appears with each JSON type, at envelope and
    item level, over valid envelopes.

    Item fields are counted inside each message first, so the shuffle carries
    one row per message and distinct (field, type), not one per item field.
    """
    parsed = common.parsed_topic(spark, tables_dir)

    def pair(k, v):
        return F.struct(k.alias("field"), json_type(v).alias("json_type"))

    env_pairs = F.transform(F.map_entries(ENVELOPE), lambda e: pair(e["key"], e["value"]))
    item_pairs = F.flatten(F.transform(
        ITEMS, lambda it: F.transform(F.map_entries(it), lambda e: pair(e["key"], e["value"]))))
    env_rows = F.transform(env_pairs, lambda p: F.struct(
        F.lit("envelope").alias("level"), p["field"].alias("field"), p["json_type"].alias("json_type"),
        F.lit(1).cast("long").alias("occurrences")))
    item_rows = F.transform(F.array_distinct(item_pairs), lambda p: F.struct(
        F.lit("item").alias("level"), p["field"].alias("field"), p["json_type"].alias("json_type"),
        F.size(F.filter(item_pairs, lambda q: q == p)).cast("long").alias("occurrences")))
    per_message = parsed.select(F.inline(F.when(F.col("is_valid"), F.concat(env_rows, item_rows))))
    return per_message.groupBy("level", "field", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("messages"))


def item_country_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of envelope and item countryCode where the item's is discarded."""
    items = explode_items(common.parsed_topic(spark, tables_dir), "partition", "offset")
    env_code = envelope_code()
    item_code = value_text(F.col("item")[COUNTRY])
    pairs = keep_where(
        items,
        F.map_contains_key("item", COUNTRY) & ~env_code.eqNullSafe(item_code),
        env_code.alias("envelope_code"),
        item_code.alias("item_code"),
    )
    return pairs.groupBy("envelope_code", "item_code").agg(F.count(F.lit(1)).alias("items"))
