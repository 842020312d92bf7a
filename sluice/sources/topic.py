"""The message topic, read in batch or as a stream.

Records have the columns of Spark's Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  With
``fmt="kafka"`` they come from a live topic; any file format (Parquet by default)
reads a landed copy with the same columns, which is how the jobs are tested.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import utf8_or_null
from sluice.sources.tables import stream_parquet

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

DEFAULT_INPUT_TOPIC = "data"
DEFAULT_OUTPUT_TOPIC = "etldata"


@dataclass
class TopicSource:
    """Where topic records come from.

    ``fmt="kafka"``: ``topic`` is subscribed and ``options`` are passed on (for
    example ``{"kafka.bootstrap.servers": "..."}``).  Any other format reads the
    records from ``path``.  ``max_files_per_trigger`` and ``max_offsets_per_trigger``
    bound each micro-batch, so a first run doesn't take the whole topic at once.
    """

    fmt: str = "parquet"
    path: str | None = None
    topic: str = DEFAULT_INPUT_TOPIC
    options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = 64
    max_offsets_per_trigger: int | None = 5_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        """All records as a batch DataFrame."""
        if self.fmt == "kafka":
            df = (spark.read.format("kafka").options(**self.options)
                  .option("subscribe", self.topic).option("startingOffsets", "earliest").load())
        else:
            df = spark.read.format(self.fmt).schema(RECORD_SCHEMA).options(**self.options).load(self.path)
        return df.select(*RECORD_COLUMNS)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Records as a streaming DataFrame, from the earliest offset."""
        reader = spark.readStream
        if self.fmt == "kafka":
            reader = (reader.format("kafka").options(**self.options)
                      .option("subscribe", self.topic).option("startingOffsets", "earliest"))
            if self.max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
            return reader.load().select(*RECORD_COLUMNS)
        reader = reader.schema(RECORD_SCHEMA).options(**self.options)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        if self.fmt == "parquet":
            df = stream_parquet(spark, reader, self.path)
        else:
            df = reader.format(self.fmt).load(self.path)
        return df.select(*RECORD_COLUMNS)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes decoded as UTF-8 text, invalid values flagged.

    Columns: partition, offset, timestamp, key_text, value_text, valid_utf8.
    ``value_text`` is exact (nothing trimmed); it and ``key_text`` are null when
    the bytes are null or not valid UTF-8.
    """
    return records.select(
        "partition",
        "offset",
        "timestamp",
        utf8_or_null("key").alias("key_text"),
        utf8_or_null("value").alias("value_text"),
        F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(False)).alias("valid_utf8"),
    )
