"""Ingest topic records and dropped log files into a typed event table, and publish log lines.

Ingestion parses every record once and writes events and rejected lines together through Spark's file
sink, partitioned by status. The sink's log and the checkpoint make every record appear exactly once,
also across restarts. Nothing is dropped for lateness.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.operators import events
from cartflow.schema import SPOOL_LINE
from cartflow.sources.spool import read_large_logs
from cartflow.streaming.tables import BatchTables, Table


@dataclass
class IngestJob:
    """A stream of ``source`` rows ('topic' records or 'spool' lines) into an event table and a quarantine under ``root``."""

    spark: SparkSession
    root: str
    source: str = "topic"

    def _classify(self, rows: DataFrame) -> DataFrame:
        return events.classify_topic_records(rows) if self.source == "topic" else events.classify_spool_lines(rows)

    @property
    def keys(self) -> tuple[str, ...]:
        return events.TOPIC_KEY if self.source == "topic" else events.SPOOL_KEY

    def start(self, rows: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        classified = self._classify(rows)
        self.schema = classified.schema
        writer = classified.writeStream.format("parquet").partitionBy("status").option(
            "path", os.path.join(self.root, "ingested")
        )
        writer = writer.option("checkpointLocation", os.path.join(self.root, "checkpoint"))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.root, "ingested"))

    def events(self) -> DataFrame:
        return events.events_of(self._read(), self.keys)

    def rejected(self) -> DataFrame:
        return events.rejects_of(self._read(), self.keys)


class LogFilesJob:
    """A stream of log files of any size into an event table and a quarantine under ``root``.

    A batch names its new files, and many tasks then read each of them. Every file counts once, also
    across stops.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        schema = events.classify_spool_lines(spark.createDataFrame([], SPOOL_LINE)).schema
        self.tables = BatchTables(spark, os.path.join(root, "files"), {"ingested": Table(schema)})

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        if self.tables.has(batch_id):
            return
        # Only names come here, at most as many as the stream takes up at a time. Spark gives some of them twice
        # if another file's name has a wildcard in it.
        paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", row.path) for row in files.select("path").distinct().collect()]
        rows = {"ingested": events.classify_spool_lines(read_large_logs(self.spark, paths))} if paths else {}
        self.tables.add(batch_id, rows)

    def start(self, files: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Take in the files of :func:`cartflow.sources.spool.log_file_stream`."""
        writer = files.writeStream.foreachBatch(self).option("checkpointLocation", os.path.join(self.root, "checkpoint"))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def events(self) -> DataFrame:
        return events.events_of(self.tables.read("ingested"), events.SPOOL_KEY)

    def rejected(self) -> DataFrame:
        return events.rejects_of(self.tables.read("ingested"), events.SPOOL_KEY)


#: What tells a published line's place: files in the order of their times and names, lines as in the file.
PLACE = ("file_mtime", "file_name", "line_no")


def _headers() -> Column:
    """The line's place as Kafka headers: the time in microseconds, all as text."""
    texts = F.unix_micros("file_mtime").cast("string"), F.col("file_name"), F.col("line_no").cast("string")
    return F.array(
        *[F.struct(F.lit(name).alias("key"), F.encode(c, "UTF-8").alias("value")) for name, c in zip(PLACE, texts, strict=True)]
    )


def place_of(records: DataFrame) -> DataFrame:
    """Published Kafka records (read with their ``headers``) with the columns of ``PLACE``, by which they can be sorted.

    This restores the order of the files across topic partitions.
    """
    header = lambda name: F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string")
    return records.withColumns(
        {
            "file_mtime": F.timestamp_micros(header("file_mtime").cast("long")),
            "file_name": header("file_name"),
            "line_no": header("line_no").cast("int"),
        }
    )


class PublishJob:
    """A stream that moves log lines onto the event topic, each file once and in the order of its lines.

    All lines of a file go to one of ``partitions`` topic partitions. A task writes a partition in the
    order of the files' times, names and lines, and each record carries these, so that readers can
    order the files of several partitions. With ``kafka`` options the records go to Kafka, at least
    once; otherwise to a record archive under ``root``, exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, kafka: dict[str, str] | None = None, partitions: int = 12):
        self.root, self.kafka, self.partitions = root, kafka, partitions
        columns = "partition int, file_mtime timestamp, file_name string, line_no int, value binary"
        self.archive = BatchTables(spark, os.path.join(root, "topic"), {"records": Table(columns)})

    def records(self, lines: DataFrame) -> DataFrame:
        """Lines as records (partition, headers, value) with their places, each partition's in order."""
        partition = F.pmod(F.hash("file_name"), F.lit(self.partitions)).alias("partition")
        records = lines.select(partition, *PLACE, _headers().alias("headers"), F.encode("line", "UTF-8").alias("value"))
        return records.repartition(self.partitions, "partition").sortWithinPartitions("partition", *PLACE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.kafka:
            self.records(batch).select("partition", "headers", "value").write.format("kafka").options(**self.kafka).save()
        elif not self.archive.has(batch_id):
            self.archive.add(batch_id, {"records": self.records(batch)})

    def start(self, lines: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self).option(
            "checkpointLocation", os.path.join(self.root, "checkpoint")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def published(self) -> DataFrame:
        return self.archive.read("records").select("file_name", "line_no", "value")
