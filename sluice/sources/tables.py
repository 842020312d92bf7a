"""Named Parquet tables in a folder, and file-stream access to them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name``: ``<tables_dir>/<name>.parquet`` (a file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


# Session setting: number of partitions that scans are dealt out to before parsing.
SCAN_PARTITIONS = "spark.sluice.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to as many partitions as ``spark.sluice.scanPartitions`` says.

    Parsing JSON is CPU-bound, so this helps where a table is stored as a few large row
    groups.  It shuffles every row; without the setting the scan stays as it is.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def spread_evenly(df: DataFrame) -> DataFrame:
    """Deal rows out like ``spread``, without the setting to two partitions for each core.

    For a slice of a table that is stored in the slice's order: its rows then lie in few files,
    whose tasks would do all the parsing while the other cores wait.
    """
    session = df.sparkSession
    return df.repartition(int(session.conf.get(SCAN_PARTITIONS, None) or 2 * session.sparkContext.defaultParallelism))


def stream_parquet(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Open a Parquet path as a file stream.

    A streaming file source needs a folder; a single file, on any storage that Spark reads,
    is read through its folder with a file-name filter.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)
