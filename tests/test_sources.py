"""Sources read real files: dropped log files become numbered lines, each file exactly once."""

from __future__ import annotations

import os

import pytest

from cartflow.operators import events
from cartflow.sources.spool import log_file_stream, read_large_logs, read_log_dir
from cartflow.streaming.ingest import IngestJob, LogFilesJob

# Made-up log lines for the test.
LINE_A = "011788376658,Jkskw,46,man,1000004,15.22,400010,pv,13022058437,a@example.com,2026-08-28"
LINE_B = "021788376662,Fowzw,40,woman,718204,140.71,906001,buy,15079584682,b@example.com,2026-08-30"
HEADER = "rowkey,username,age,sex,goods_id,price,store_id,behavior,phone,email,event_date"


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(text.encode("utf-8"))
    os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def drop_dir(tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    _write(str(folder), "a.log", "﻿" + LINE_A + "\r\n" + LINE_B + "\r\n", 1_788_000_000)
    _write(str(folder), "b.log", HEADER + "\n" + LINE_B + ",,\n\n", 1_788_000_060)
    _write(str(folder), "b-resend.log", HEADER + "\n" + LINE_B + ",,\n\n", 1_788_000_120)
    return str(folder)


def test_log_files_become_numbered_lines(spark, drop_dir):
    rows = {(r.file_name, r.line_no): r.line for r in read_log_dir(spark, drop_dir).collect()}
    assert rows == {
        ("a.log", 1): "﻿" + LINE_A + "\r",
        ("a.log", 2): LINE_B + "\r",
        ("b.log", 1): HEADER,
        ("b.log", 2): LINE_B + ",,",
        ("b.log", 3): "",
        ("b-resend.log", 1): HEADER,
        ("b-resend.log", 2): LINE_B + ",,",
        ("b-resend.log", 3): "",
    }


def test_large_files_are_read_in_blocks(spark, drop_dir):
    # Made-up lines of many lengths, some of them empty.
    text = "".join("x" * (k * 7919 % 97) + ("\r\n" if k % 5 == 0 else "\n") for k in range(3000))
    _write(drop_dir, "backlog.log", text + "no newline", 1_788_000_180)
    rows = lambda df: sorted((r.file_name, r.line_no, r.line.lstrip("\ufeff"), r.file_mtime) for r in df.collect())
    expected = rows(read_log_dir(spark, drop_dir))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        blocks = spark.read.text(drop_dir + "/backlog.log").select("_metadata.file_block_start").distinct()
        assert blocks.count() > 5
        assert rows(read_large_logs(spark, drop_dir)) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_parsed_log_lines_drop_bom_and_carriage_returns(spark, drop_dir):
    lines = read_log_dir(spark, drop_dir)
    parsed = {(r.file_name, r.line_no): r for r in events.parse_spool_lines(lines).collect()}
    assert parsed[("a.log", 1)].rowkey == "011788376658"
    assert parsed[("a.log", 2)].event_date == "2026-08-30"
    assert parsed[("b.log", 1)].event_date == "event_date"
    assert len(parsed) == 6
    rejected = events.rejected_spool_lines(lines).collect()
    assert {(r.file_name, r.line_no, r.n_fields) for r in rejected} == {("b.log", 3, 0), ("b-resend.log", 3, 0)}


def test_directory_stream_reads_each_file_once_and_archives(spark, drop_dir, tmp_path):
    job = IngestJob(spark, str(tmp_path / "job"), "spool")
    archive = str(tmp_path / "archive")

    def run():
        query = job.start(read_log_dir(spark, drop_dir, streaming=True, max_files_per_trigger=1, archive_dir=archive))
        query.awaitTermination()
        assert query.exception() is None

    run()
    _write(drop_dir, "c.log", LINE_A + "\n", 1_788_000_180)
    run()
    run()
    got = job.events().collect()
    assert sorted((r.file_name, r.line_no) for r in got) == sorted(
        [("a.log", 1), ("a.log", 2), ("b.log", 1), ("b.log", 2), ("b-resend.log", 1), ("b-resend.log", 2), ("c.log", 1)]
    )
    assert len(job.rejected().collect()) == 2


def test_large_files_are_taken_in_once(spark, drop_dir, tmp_path):
    rows = lambda df: sorted(map(tuple, df.collect()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1")  # no file may be read as one value
    try:
        for name, pairs in (("[1] {x}*ä%20.log", 500), ("late.log", 3), ("empty.log", 0)):
            _write(drop_dir, name, f"{LINE_B}\nno event\n" * pairs, 1_788_000_180)
            job = LogFilesJob(spark, str(tmp_path / "job"))
            query = job.start(log_file_stream(spark, drop_dir))
            query.awaitTermination()
            assert query.exception() is None
        lines = read_log_dir(spark, drop_dir).where("line != '' OR file_name != 'empty.log'")
        found = rows(job.events()), rows(job.rejected())
        assert found == (rows(events.parse_spool_lines(lines)), rows(events.rejected_spool_lines(lines)))
        assert len(found[0]) == 6 + 503 and len(found[1]) == 2 + 503
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_published_events_parse_back(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from cartflow.plans.batch import topic_events
    from cartflow.schema import TOPIC_RECORD
    from cartflow.sinks.topic import start_publishing
    from cartflow.sources.topic import topic_archive_stream

    # Topic records go out as a stream of events and come back as a record archive.
    source = str(tmp_path / "source")
    spark.read.parquet(os.path.join(sf001, "topic_records.parquet")).write.parquet(source)
    parsed = events.parse_topic_records(topic_archive_stream(spark, source, "*.parquet"))
    archive = str(tmp_path / "archive")
    query = start_publishing(parsed, str(tmp_path / "checkpoint"), archive=archive)
    query.awaitTermination()
    records = spark.read.parquet(archive).select(
        F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"), F.col("key").alias("record_key"), "value",
    )
    again = events.parse_topic_records(records.select(*[f.name for f in TOPIC_RECORD.fields]))
    cols = list(events.EVENT_VALUE_COLUMNS)
    expected = topic_events(spark, sf001).select(*cols)
    assert again.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(again.select(*cols)).count() == 0
