"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.streaming.workdir import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return it as read from there.

    This cuts the lineage: what was computed survives the loss of any executor, and
    later joins see its true size.  Spark removes the folder when the session ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(divisor))


def sample_texts(docs: DataFrame, labels: DataFrame, per_label: int, most: int) -> list:
    """At most ``per_label`` texts of each label and ``most`` in all, as (text, label) rows.

    ``labels`` has ``doc_id`` and ``label``.  Rows are picked by a hash of the id, so
    reruns agree.  The ids are picked first: only those rows' texts are moved.  Up to 1000
    per label, Spark prunes the ranking in each task before it shuffles.
    """
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .withColumn("pick", F.row_number().over(by_hash))
        .where(F.col("pick") <= per_label)
        .orderBy("pick", "label")
        .limit(most)
        .select("doc_id", "label")
        .dropDuplicates(["doc_id"])
    )
    return (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(picked), "doc_id")  # at most ``most`` ids and labels
        .limit(most)
        .select("text", "label")
        .collect()
    )


def portions(lengths: Iterable[int | None], most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into ranges whose lengths add up to about ``most`` (a longer text stands alone)."""
    start = end = total = 0
    for end, length in enumerate(lengths, 1):
        if total and total + (length or 0) > most:
            yield start, end - 1
            start, total = end - 1, 0
        total += length or 0
    if start < end:
        yield start, end
