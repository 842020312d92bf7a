"""Continuous transform of JSON-lines files arriving in a landing folder.

The file stream source records which files it has processed in the checkpoint,
so each file is transformed once, across restarts; a copy under a new name is a
new file.  Each file is read whole and split into numbered lines (see
``sluice.sources.lines``).  Each micro-batch reads the area map anew, writes its
output messages as JSON-lines (``file_name``, ``line_no``, ``item_index``,
``value``) and its malformed lines to the rejects table, both per batch id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.lookup import country_area_index
from sluice.plans.files import line_rejects, transform_lines
from sluice.sources.area_map import MapLoader, latest_version, require_loadable
from sluice.sources.lines import path_within, split_file_lines
from sluice.sources.sinks import write_table_batch


def read_landing_stream(spark: SparkSession, landing: str, glob: str = "*.jsonl",
                        max_files_per_trigger: int | None = None, relative: bool = True) -> DataFrame:
    """New files under ``landing`` as (file_name, line_no, value) rows.

    With ``relative``, file names are given relative to the landing folder.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing).select(F.col("_metadata.file_path").alias("file_name"), "value")
    if relative:
        files = files.withColumn("file_name", path_within(landing, F.col("file_name")))
    return split_file_lines(files)


def start_files_stream(spark: SparkSession, lines: DataFrame, map_loader: MapLoader, output: str,
                       rejects_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the transform over a stream of landed lines."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        index = country_area_index(latest_version(require_loadable(map_loader(batch.sparkSession, batch_id))))
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            out = transform_lines(kept, index)
            out.write.mode("overwrite").json(f"{output}/batch={batch_id}")
            write_table_batch(line_rejects(kept), rejects_path, batch_id)
        finally:
            kept.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
