"""A stored table whose parts are replaced together.

Rows lie under ``rows/load=<name>/part=<part>``.  Nothing is ever overwritten: a change writes
its parts anew and then publishes a list that says which load each part is read from.  A list
counts once Spark has marked it as complete, so a run that fails at any point leaves the last
published state as it was, and readers never see half a change.  Loads that no list names any
more can be deleted at leisure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark has finished writing, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])


@dataclass
class PartedTable:
    """The table at ``path``; ``schema`` lists its columns without ``part``."""

    spark: SparkSession
    path: str
    schema: str

    def parts(self) -> dict[str, str]:
        """The load that each part is read from: one entry for each part, not for each row."""
        lists = complete_folders(self.spark, f"{self.path}/lists")
        if not lists:
            return {}
        rows = self.spark.read.schema("part string, load string").parquet(f"{self.path}/lists/{lists[-1]}")
        return {row.part: row.load for row in rows.collect()}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows as last published, with their ``part``; only the files of ``parts`` are opened."""
        every = self.parts()
        return self.read_loads({part: every[part] for part in (every if parts is None else parts) if part in every})

    def read_loads(self, loads: dict[str, str]) -> DataFrame:
        """The rows of some parts, each as a given load has it."""
        schema = f"{self.schema}, load string, part string"
        if not loads:
            return self.spark.createDataFrame([], schema).drop("load")
        wanted = [f"{load}/{part}" for part, load in loads.items()]
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/rows")
        return rows.where(F.concat_ws("/", "load", "part").isin(wanted)).drop("load")

    def write(self, rows: DataFrame) -> str:
        """Store rows with a ``part`` as a new load, which isn't read before it is published."""
        load = uuid.uuid4().hex
        rows.write.partitionBy("part").parquet(f"{self.path}/rows/load={load}")
        return load

    def publish(self, changed: dict[str, str]) -> None:
        """Read the given parts from other loads from now on.  One writer at a time may do this."""
        number = len(complete_folders(self.spark, f"{self.path}/lists"))
        rows = self.spark.createDataFrame([*(self.parts() | changed).items()], "part string, load string")
        rows.coalesce(1).write.parquet(f"{self.path}/lists/{number:08d}-{uuid.uuid4().hex}")
