"""Publish events to the event topic: as Kafka records, or appended to the topic's record archive.

A record's value is the event's raw line (see ``operators.events.encode_line``) and it has no key.
The Kafka branch needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.operators.events import encode_line


def event_records(events: DataFrame) -> DataFrame:
    """(key, value) records for typed events: no key, the raw line as UTF-8 bytes."""
    return events.select(F.lit(None).cast("binary").alias("key"), F.encode(encode_line(events), "UTF-8").alias("value"))


def publish_events(events: DataFrame, kafka: dict[str, str]) -> None:
    """Write a batch of events to a Kafka topic; ``kafka`` holds e.g. kafka.bootstrap.servers, topic."""
    event_records(events).write.format("kafka").options(**kafka).save()


def start_publishing(events: DataFrame, checkpoint: str, kafka: dict[str, str] | None = None,
                     archive: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Stream events to Kafka, or to a Parquet record archive when no Kafka options are given.

    The Kafka sink delivers each record at least once; the archive is written by Spark's file sink,
    whose log makes every micro-batch appear exactly once.
    """
    records = event_records(events)
    if kafka:
        writer = records.writeStream.format("kafka").options(**kafka)
    else:
        if archive is None:
            raise ValueError("give Kafka options or an archive folder")
        writer = records.writeStream.format("parquet").option("path", archive)
    return (
        writer.option("checkpointLocation", os.path.join(checkpoint))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
