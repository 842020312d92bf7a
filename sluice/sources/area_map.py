"""The area map: versions of (area_code, members) rows.

The map is small and changes while a stream runs, so it is read again for each
micro-batch (a stream-static join on a file path would not see new versions).
A loader is any callable ``(spark, batch_id) -> DataFrame`` returning
``snapshot_id, taken_at, area_code, members``; the batch id lets a caller pin the
version a replayed micro-batch used.  Publishing each version under a new path
instead of overwriting keeps readers consistent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAP_COLUMNS = ["snapshot_id", "taken_at", "area_code", "members"]
MapLoader = Callable[[SparkSession, int | None], DataFrame]


def read_area_map(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All versions of the map stored at ``path``."""
    return spark.read.format(fmt).load(path).select(*MAP_COLUMNS)


def file_map_loader(path: str, fmt: str = "parquet") -> MapLoader:
    """A loader that re-reads the map files at ``path`` on every call."""

    def load(spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        return read_area_map(spark, path, fmt)

    return load


def latest_version(versions: DataFrame) -> DataFrame:
    """The rows of the version with the largest snapshot_id.

    The maximum is a one-row aggregate; joining on it keeps this a plan rather
    than a value fetched to the driver.
    """
    newest = versions.agg(F.max("snapshot_id").alias("snapshot_id"))
    return versions.join(F.broadcast(newest), "snapshot_id")


def require_loadable(versions: DataFrame) -> DataFrame:
    """Fail now, with a clear error, if the map cannot be read.

    Resolving the schema touches the storage, so a missing or unreadable map
    fails the batch instead of silently recoding everything to null.
    """
    missing = [c for c in MAP_COLUMNS if c not in versions.columns]
    if missing:
        raise ValueError(f"area map lacks columns {missing}")
    return versions
