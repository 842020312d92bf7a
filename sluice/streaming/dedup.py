"""Dropping producer re-sends from the record stream.

Records equal in key and value bytes are copies (a null key equals a null key);
one of each group is kept.  Records with a null value (tombstones) are never
copies of each other: their dedup identity is their own (partition, offset).
The state holds the key and a SHA-256 of the value, not the payload, and is
checkpointed with the query, so a restart never emits a second copy.

By default the state is exact and grows with the distinct records seen.  With
``retention`` (for example "24 hours") the state forgets a record once the
stream's record time has moved past it by that much: copies sent further apart
are then both kept, and records older than the watermark are dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST = "_value_digest"


def with_dedup_identity(records: DataFrame) -> DataFrame:
    """Add the value digest that identifies copies (unique for null values)."""
    own = F.concat(F.lit("tombstone:"), F.col("partition").cast("string"), F.lit(":"),
                   F.col("offset").cast("string"))
    return records.withColumn(DIGEST, F.when(F.col("value").isNull(), own).otherwise(F.sha2("value", 256)))


def drop_resent(records: DataFrame, retention: str | None = None) -> DataFrame:
    """One record per distinct (key, value); works in batch and streaming."""
    keyed = with_dedup_identity(records)
    if retention is None:
        kept = keyed.dropDuplicates(["key", DIGEST])
    else:
        kept = keyed.withWatermark("timestamp", retention).dropDuplicatesWithinWatermark(["key", DIGEST])
    return kept.drop(DIGEST)
