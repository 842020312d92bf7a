"""Command-line entry point for the continuous transform.

    spark-submit --py-files sluice.zip sluice/cli.py --source-format kafka \
        --bootstrap HOST:9092 --map-path /shared/area_map/ --work-dir /shared/jobs/etl

reads topic ``data`` (``--input-topic``), recodes with the newest map version
at ``--map-path`` read afresh for every micro-batch, writes JSON messages
without key to topic ``etldata`` (``--output-topic``) or to a folder
(``--output-format text``), and keeps rejects and its checkpoint under
``--work-dir``.  Restarting with the same work folder resumes where it stopped.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from sluice.sources.area_map import file_map_loader
from sluice.sources.sinks import MessageSink
from sluice.sources.topic import DEFAULT_INPUT_TOPIC, DEFAULT_OUTPUT_TOPIC, TopicSource
from sluice.streaming.dedup import drop_resent
from sluice.streaming.etl import start_etl_stream


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="sluice", description="Flatten and recode JSON envelopes continuously.")
    p.add_argument("--input-topic", default=DEFAULT_INPUT_TOPIC)
    p.add_argument("--output-topic", default=DEFAULT_OUTPUT_TOPIC)
    p.add_argument("--source-format", default="kafka", help="kafka, or a file format for landed records")
    p.add_argument("--source-path", help="folder of landed records when not reading Kafka")
    p.add_argument("--bootstrap", help="Kafka bootstrap servers")
    p.add_argument("--output-format", default="kafka", help="kafka, or text for a JSON-lines folder")
    p.add_argument("--map-path", required=True, help="area map location (Parquet)")
    p.add_argument("--work-dir", required=True, help="shared folder for checkpoint, rejects and file output")
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--trigger", default="30 seconds", help="processing-time trigger interval")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--drop-resent", action="store_true", help="drop producer re-sends first")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("sluice-etl").getOrCreate()
    kafka = {"kafka.bootstrap.servers": args.bootstrap} if args.bootstrap else {}
    source = TopicSource(fmt=args.source_format, path=args.source_path, topic=args.input_topic,
                         options=kafka if args.source_format == "kafka" else {},
                         max_offsets_per_trigger=args.max_offsets_per_trigger)
    sink = MessageSink(fmt=args.output_format, topic=args.output_topic,
                       path=os.path.join(args.work_dir, "etldata"),
                       options=kafka if args.output_format == "kafka" else {})
    query = start_etl_stream(spark, source, file_map_loader(args.map_path), sink,
                             os.path.join(args.work_dir, "rejects"), os.path.join(args.work_dir, "checkpoint"),
                             available_now=args.once, processing_time=None if args.once else args.trigger,
                             prepare=drop_resent if args.drop_resent else None)
    query.awaitTermination()


if __name__ == "__main__":
    main()
