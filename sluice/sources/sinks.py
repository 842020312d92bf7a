"""Writers for output messages and rejects.

Output messages are JSON text without a key: to a Kafka topic, or to a folder of
JSON-lines files.  Inside ``foreachBatch`` each micro-batch writes its own
sub-folder ``batch=<id>`` in overwrite mode, so a replayed batch replaces its
earlier attempt instead of adding a second copy.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class MessageSink:
    """Where output messages go: ``fmt="kafka"`` with ``topic``, or a folder."""

    fmt: str = "text"
    path: str | None = None
    topic: str = "etldata"
    options: dict[str, str] = field(default_factory=dict)

    def write(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch DataFrame with one ``value`` string column."""
        if self.fmt == "kafka":
            # At least once: a replayed micro-batch may send its messages again.
            (messages.select("value").write.format("kafka").options(**self.options)
             .option("topic", self.topic).save())
            return
        target = self.path if batch_id is None else os.path.join(self.path, f"batch={batch_id}")
        writer = messages.select("value").write.mode("overwrite")
        if self.fmt == "text":
            writer.text(target)
        else:
            writer.format(self.fmt).save(target)


def write_table_batch(df: DataFrame, path: str, batch_id: int | None = None, fmt: str = "parquet") -> None:
    """Write a table beside the output: one overwritten sub-folder per batch."""
    target = path if batch_id is None else os.path.join(path, f"batch={batch_id}")
    df.write.mode("overwrite").format(fmt).save(target)
