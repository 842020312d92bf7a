"""Exact deduplication of documents by an extendible-hash index on shared files.

Texts are equal when they are identical after each run of white space became one
space.  Each portion of the rows first sends one entry for each of its texts, with its
number of copies, so a text that a third of all rows share gives a few entries only.

An entry belongs to a bucket by the first bits of its text's 64-bit key.  The directory
begins with one bucket; it doubles, by looking at one more bit, as long as a bucket holds
more than ``capacity`` entries, and only overfull buckets are split.  One task owns each
bucket: it compares the texts byte for byte, joins the entries of equal ones, and chains
different texts that share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.shared import stored
from sluice.sources.tables import read_table

#: White space that isn't one single space already.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: Entries in a bucket.  Their texts are sorted in one task, which may spill.
BUCKET_CAPACITY = 1 << 14
#: The rows are counted in this many portions before their texts meet in a bucket.
PORTIONS = 16
#: Bits of the key that the directory may look at: at most 65,536 slots.
DIRECTORY_BITS = 16


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS)


def bucket_directory(entries: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Map each directory slot (the key's first bits) to its bucket.

    Returns slot, depth (bits that the bucket's keys share) and bucket (those bits).
    A slot's bucket is the shallowest that holds at most ``capacity`` entries; at full
    depth a bucket may hold more.
    """
    slots = entries.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))))
    levels = levels.withColumn("bucket", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)"))
    fits = (F.col("load") <= capacity) | (F.col("depth") == DIRECTORY_BITS)
    loads = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("load")).where(fits)
    depths = levels.join(loads, ["depth", "bucket"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    return depths.withColumn("bucket", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)"))


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One entry for each distinct text: bucket, depth, key, chain, text_sha256, keep_id, group_size.

    ``chain`` numbers the texts of one key from 1.  Entries lie in the shared folder,
    each bucket written by the task that owns it, in key order.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    portion = F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS))
    counted = texts.groupBy(F.xxhash64("text").alias("key"), "text", portion.alias("portion")).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("copies")
    )
    entries = stored(counted.drop("portion"), "text-entries")
    slots = F.broadcast(bucket_directory(entries, capacity))  # at most 65,536 rows of three numbers
    owned = entries.withColumn("slot", _slot(F.col("key"))).join(slots, "slot").repartition("bucket")
    # Rows already lie by bucket, so the owner groups them without another shuffle.
    found = owned.groupBy("bucket", "depth", "key", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    index = found.withColumn("text_sha256", F.sha2("text", 256)).drop("text").withColumn("chain", chain)
    return stored(index.select("bucket", "depth", "key", "chain", "text_sha256", "keep_id", "group_size"), "text-index")


def find_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs doc_id and text; other columns are ignored.  Of equal texts the row
    with the smallest doc_id stays; of rows that also share that id, exactly one.  A null
    id stays only if its whole group has none.  Null texts equal empty ones.  An empty
    table gives an empty result.
    """
    index = build_index(docs, capacity)
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")
    )
    same = Window.partitionBy("doc_id", "key", "text_sha256").orderBy("doc_id")
    rows = rows.withColumn("repeat", F.row_number().over(same))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = find_copies(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha")
    )
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id"), F.sha2(normalised(F.col("text")), 256).alias("sha")
    )
    stays = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha"))
    same = Window.partitionBy("doc_id", "sha").orderBy("doc_id")
    kept_rows = rows.join(kept, stays, "left_semi").withColumn("repeat", F.row_number().over(same))
    return kept_rows.where("repeat = 1").select("doc.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return find_copies(read_table(spark, tables_dir, "documents"))
