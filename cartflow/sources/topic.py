"""The event topic: records with (kafka_partition, kafka_offset, kafka_ts, record_key, value).

Three ways in, all with the same record columns:

* ``topic_stream`` subscribes to a Kafka topic (needs the Spark Kafka connector on the classpath);
* ``topic_archive_stream`` streams record files that a topic archiver wrote to a directory;
* ``read_topic_records`` scans such an archive in batch, for backfills.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.schema import TOPIC_RECORD

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; ``starting_offsets`` is 'earliest', 'latest' or a JSON offset map.

    Only the first run uses the starting offsets; a restart resumes from the query checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("record_key"),
        F.col("value"),
    )


def topic_archive_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    starting_offsets: Mapping[int, int] | None = None,
    starting_time: dt.datetime | None = None,
) -> DataFrame:
    """Stream topic record files (Parquet) as they appear under ``path``; each file is read once.

    ``starting_offsets`` gives the first offset wanted of some topic partitions, the others start at their
    earliest record; ``starting_time`` leaves out records of earlier times. Parquet files know the range of
    either in each row group, so of older files Spark reads the footers only.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(path).select(*RECORD_COLUMNS)
    for partition, offset in (starting_offsets or {}).items():
        records = records.where((F.col("kafka_partition") != partition) | (F.col("kafka_offset") >= offset))
    return records if starting_time is None else records.where(F.col("kafka_ts") >= F.lit(starting_time))


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_RECORD).parquet(path).select(*RECORD_COLUMNS)
