"""Streams give the same tables whatever files, batches, stops and replays their input comes in."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartflow.operators import daily, dashboard
from cartflow.operators.serving import long_form
from cartflow.plans import streams
from cartflow.plans.batch import serving_tables
from cartflow.plans.statements_sql import SQL_BY_QUERY
from cartflow.schema import DAILY_TABLES, SPOOL_LINE, TOPIC_RECORD
from cartflow.sources.topic import topic_archive_stream
from cartflow.streaming.daily_tables import DailyTablesJob, table_of
from cartflow.streaming.feed import RankingFeedJob
from cartflow.streaming.ingest import PLACE, IngestJob, PublishJob, place_of
from cartflow.streaming.tables import BatchTables, Table

from conftest import assert_same_rows, duckdb_rows

STREAMS = [
    "behavior_count_stream", "goods_sale_stream", "store_visit_stream", "store_sale_stream", "sale_volume_stream", "ingest_topic_stream",
    "ingest_spool_files", "publish_spool_lines", "goods_ranking_feed", "daily_tables_stream",
]


@pytest.fixture(scope="module")
def parted(spark, sf001, tmp_path_factory):
    """The warehouse with topic and log lines as folders of one file for each topic partition or half of the lines."""
    root = str(tmp_path_factory.mktemp("parted"))
    topic = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    topic.repartition(6, "kafka_partition").write.parquet(os.path.join(root, "topic_records.parquet"))
    spark.read.parquet(
        os.path.join(sf001, "spool_lines.parquet")
    ).repartition(2).write.parquet(os.path.join(root, "spool_lines.parquet"))
    for name in DAILY_TABLES:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_registered_streams_read_folders_of_files(spark, sf001, parted, name):
    assert_same_rows(getattr(streams, name)(spark, parted).collect(), duckdb_rows(sf001, SQL_BY_QUERY[name]), name)


@pytest.mark.parametrize("name", STREAMS)
def test_registered_streams_read_odd_tables(spark, odd, name):
    assert_same_rows(getattr(streams, name)(spark, odd).collect(), duckdb_rows(odd, SQL_BY_QUERY[name]), name)


def test_window_totals_add_up_to_the_running_tables(spark, sf001, parted):
    rows = streams.window_totals_on_close(spark, parted)
    totals = rows.groupBy("table_name", "event_date", "dim").agg({"value": "sum"}).collect()
    expected = {
        (r.table_name, r.event_date, r.dim): r.value for r in daily.daily_totals(streams_events(spark, sf001)).collect()
    }
    assert {tuple(r[:3]): r[3] for r in totals} == expected
    assert rows.groupBy("window_start", "table_name", "event_date", "dim").count().filter("count > 1").count() == 0


def streams_events(spark, root):
    from cartflow.plans.batch import topic_events

    return topic_events(spark, root)


def test_dashboard_follows_the_stream(spark, sf001, parted):
    document = streams.dashboard_stream(spark, parted).collect()
    assert document == streams.dashboard_stream(spark, sf001).collect() and len(document) == 1


def test_served_tables_equal_a_full_rebuild(spark, sf001, parted, tmp_path):
    given = serving_tables(spark, sf001)
    served = streams.DashboardRefresh(spark, sf001, str(tmp_path / "dashboard"))

    def refresh(job, batch_id):
        served(job, batch_id)
        served.write_tables(str(tmp_path / "tables"), sf001)

    job = DailyTablesJob(spark, str(tmp_path / "job"), after_batch=refresh, modes=["running"])
    for _ in _interrupted(spark, parted, tmp_path, job):
        pass
    expected = duckdb_rows(sf001, SQL_BY_QUERY["daily_tables_stream"])
    assert_same_rows(long_form(serving_tables(spark, str(tmp_path / "tables"))).collect(), expected, "named tables")
    assert_same_rows(served.rows().drop("streamed").collect(), expected, "served tables")
    rows = job.result(given)
    rebuilt = dashboard.dashboard_document({name: table_of(rows, name) for name in daily.ALL_TABLES}).collect()
    assert served.document().collect() == rebuilt == spark.read.schema(served.document().schema).json(served.latest).collect()


def _forget_last_commit(root):
    """As after a failure between a batch's output and its commit: the batch runs again."""
    last = max(glob.glob(os.path.join(root, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))


def _interrupted(spark, parted, tmp_path, job):
    """Run a job over half of the topic's files, then over all, then its last batch again."""
    folder, files = tmp_path / "topic", sorted(glob.glob(os.path.join(parted, "topic_records.parquet", "*.parquet")))
    folder.mkdir()
    for some in (files[::2], files[1::2], []):
        for path in some:
            os.symlink(path, folder / os.path.basename(path))
        if not some:
            _forget_last_commit(job.root)
        query = job.start(topic_archive_stream(spark, str(folder), max_files_per_trigger=2))
        query.awaitTermination()
        assert query.exception() is None
        yield


def test_daily_tables_survive_stops_and_replays(spark, sf001, parted, tmp_path):
    job = DailyTablesJob(spark, str(tmp_path / "job"))
    for _ in _interrupted(spark, parted, tmp_path, job):
        pass
    again, given = DailyTablesJob(spark, job.root), serving_tables(spark, sf001)
    assert_same_rows(again.result(given).collect(), duckdb_rows(sf001, SQL_BY_QUERY["daily_tables_stream"]), "running")
    latest = again.result(given, "latest").where(
        "table_name = 'daily_store_revenue'"
    ).select("event_date", "dim", "value")
    assert_same_rows(latest.collect(), duckdb_rows(sf001, SQL_BY_QUERY["store_sale_stream"]), "appended")
    rejected = again.quarantine().collect()
    assert_same_rows(rejected, duckdb_rows(sf001, SQL_BY_QUERY["rejected_event_lines"]), "quarantine")


def test_ingestion_survives_stops_and_replays(spark, sf001, parted, tmp_path):
    job = IngestJob(spark, str(tmp_path / "job"))
    for _ in _interrupted(spark, parted, tmp_path, job):
        pass
    assert_same_rows(job.events().collect(), duckdb_rows(sf001, SQL_BY_QUERY["parse_event_lines"]), "events")
    assert_same_rows(job.rejected().collect(), duckdb_rows(sf001, SQL_BY_QUERY["rejected_event_lines"]), "quarantine")


def test_feed_prints_a_window_once_and_loses_no_purchase(spark, sf001, parted, tmp_path):
    job, printed = RankingFeedJob(spark, str(tmp_path / "job"), echo=False), []
    expected = duckdb_rows(sf001, SQL_BY_QUERY["goods_ranking_feed"])
    units = lambda rows: sum((Counter({tuple(r[:2]): int(r[2]) for r in part.collect()}) for part in rows), Counter())
    for _ in _interrupted(spark, parted, tmp_path, job):
        job.finish()
        printed.append(Counter(tuple(r) for r in job.lines().select("window_start", "goods_id").collect()))
    assert printed[0] and printed[0] <= printed[1] == printed[2] and max(printed[2].values()) == 1
    assert job.corrections().count() > 0
    told = units([job.closed(), job.corrections()])
    counted = {(r[0], r[1]): float(r[3].rsplit(":", 1)[1]) for r in expected}
    assert {(k[0].replace(tzinfo=None), k[1]): n for k, n in told.items()} == counted
    assert_same_rows(job.ranking().collect(), expected, "ranking with corrections")
    again = RankingFeedJob(spark, job.root, k=3, echo=False)
    assert again.ranking().filter("rank > 3").join(again.corrections(), "window_start").count() == 0


def test_windows_close_when_the_clock_passes_them(spark, tmp_path):
    """Made-up purchases: a minute is given out once a record is newer than its end by the delay."""
    line = "01,a,30,man,{},1.00,9,buy,1,e,2026-09-01"

    def batch(*purchases):
        rows = [(0, k, dt.datetime(2026, 9, 1, 12, m, s), None, line.format(g).encode()) for k, (m, s, g) in enumerate(purchases)]
        return spark.createDataFrame(rows, TOPIC_RECORD)

    job = RankingFeedJob(spark, str(tmp_path / "job"), echo=False, delay=dt.timedelta(minutes=2))
    lines = lambda: sorted((r.window_start.minute, r.goods_id, r.rank, r.line[-3:]) for r in job.lines().collect())
    job(batch((0, 5, "7"), (0, 9, "7"), (1, 0, "8"), (2, 59, "8")), 0)
    assert lines() == []
    job(batch((0, 30, "9"), (3, 0, "8")), 1)
    assert lines() == [(0, "7", 1, "2.0"), (0, "9", 2, "1.0")]
    job(batch((0, 30, "9"), (3, 0, "8")), 1)  # the same batch again
    job(batch((0, 1, "9"), (0, 2, "9"), (1, 1, "8")), 2)
    assert lines() == [(0, "7", 1, "2.0"), (0, "9", 2, "1.0")]
    assert [(r.goods_id, r.value) for r in job.corrections().collect()] == [("9", 2)]
    assert sorted((r.goods_id, r.rank) for r in job.ranking().collect()) == [("7", 2), ("9", 1)]
    job.finish()
    assert lines()[2:] == [(1, "8", 1, "2.0"), (2, "8", 1, "1.0"), (3, "8", 1, "1.0")]


def test_parts_combine_as_they_gather(spark, tmp_path):
    sums = Table("key string, n bigint", lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))
    tables = BatchTables(spark, str(tmp_path / "tables"), {"sums": sums, "rows": Table("n bigint")})
    for batch in range(75):
        rows = spark.range(1).select(F.lit("a").alias("key"), F.lit(batch).cast("long").alias("n"))
        tables.add(batch, {"sums": rows, "rows": rows} if batch % 25 == 0 else {"sums": rows}, notes={"last": batch})
    again = BatchTables(spark, tables.path, tables.tables)
    assert len(again.parts("sums")) == 1 + 1 + 3 and again.read("sums").count() == 5
    assert again.read("sums").agg(F.sum("n")).first()[0] == sum(range(75)) and again.note("last") == 74
    assert sorted(r.n for r in again.read("rows").collect()) == [0, 25, 50]
    assert again.has(74) and not again.has(75)
    again.write("rows", rows.select("n"))  # a writer that fails before its batch counts
    assert again.read("rows").count() == 3
    tables.add(75, {}, instead={"rows": rows})
    with pytest.raises(RuntimeError):
        tables.log.add(76, {})
    assert again.has(75) and [r.n for r in again.read("rows").collect()] == [74]


def test_files_are_published_in_line_order(spark, sf001, tmp_path):
    job = PublishJob(spark, str(tmp_path / "job"), partitions=3)
    lines = spark.read.parquet(os.path.join(sf001, "spool_lines.parquet"))
    job(lines.repartition(7), 0)
    written = {}
    for path in sorted(glob.glob(os.path.join(job.archive.path, *job.archive.parts("records"), "*.parquet"))):
        for r in spark.read.parquet(path).coalesce(1).collect():
            written.setdefault(r.partition, []).append((path, r.file_name, r.line_no))
    assert set(written) <= {0, 1, 2}
    for rows in written.values():
        assert len({path for path, *_ in rows}) == 1
        for name in {name for _, name, _ in rows}:
            numbers = [n for _, file, n in rows if file == name]
            assert numbers == sorted(numbers)
    job(lines.repartition(2), 0)
    assert job.published().count() == lines.count()


def test_published_files_can_be_ordered_across_partitions(spark, tmp_path):
    """Made-up log lines of three files that go to several topic partitions."""
    at = lambda minute: dt.datetime(2026, 9, 1, 12, minute)
    lines = [(f, k, f"{f} {k}", at(m)) for f, m in (("b.log", 1), ("a.log", 2), ("ä.log", 1)) for k in range(1, 13)]
    job = PublishJob(spark, str(tmp_path / "job"), partitions=5)
    records = job.records(spark.createDataFrame(lines, SPOOL_LINE).repartition(4)).select("partition", "headers", "value")
    assert records.select("partition").distinct().count() > 1
    placed = [r.value.decode() for r in place_of(records).orderBy(*PLACE).collect()]
    assert placed == [f"{f} {k}" for f in ("b.log", "ä.log", "a.log") for k in range(1, 13)]


def test_archive_streams_start_where_they_are_told(spark, tmp_path):
    folder, at = str(tmp_path / "topic"), lambda k: dt.datetime(2026, 9, 1, 12, k)
    rows = [(p, k, at(k), None, b"x") for p in (0, 1, 2) for k in range(10)]
    spark.createDataFrame(rows, TOPIC_RECORD).repartition(3, "kafka_partition").write.parquet(folder)

    def read(**start):
        query = topic_archive_stream(spark, folder, **start).writeStream.format("memory").queryName("started")
        query.trigger(availableNow=True).start().awaitTermination()
        return {(r.kafka_partition, r.kafka_offset) for r in spark.table("started").collect()}

    assert read(starting_offsets={0: 8, 1: 10}) == {(0, 8), (0, 9)} | {(2, k) for k in range(10)}
    assert read(starting_time=at(7)) == {(p, k) for p in (0, 1, 2) for k in (7, 8, 9)}
    assert len(read()) == 30
