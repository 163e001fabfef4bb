"""Streaming jobs over a warehouse folder, run until the input available now has been read.

The topic is read from its record archive (``topic_records.parquet`` in the warehouse folder) and
the log lines from their export (``spool_lines.parquet``), each a file or a folder of files; against a
live system the same job classes take ``sources.topic.topic_stream`` or
``sources.spool.read_log_dir(streaming=True)``. Every job keeps its checkpoint and output under a fresh
folder in the shared checkpoint area and returns its final output, read back. Restarting a job class
on the same folder continues it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators import daily, dashboard, events, windows
from cartflow.plans.batch import serving_tables
from cartflow.schema import MONEY_SUM_TYPE
from cartflow.session import work_dir
from cartflow.sources.spool import log_content_stream, spool_line_stream
from cartflow.sources.topic import topic_archive_stream
from cartflow.streaming.carts import CartReminders
from cartflow.streaming.closing import ClosingWindows
from cartflow.streaming.daily_tables import DailyTablesJob, table_of
from cartflow.streaming.feed import RankingFeedJob
from cartflow.streaming.ingest import IngestJob, PublishJob
from cartflow.streaming.served import ServedTables


def _stream_path(root: str, name: str) -> str:
    """A pattern for one table. A stream takes a folder, not a file, unless the path is a pattern."""
    return f"{root}/{name}.parque[t]"


def topic(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of records, read from its archive in the warehouse folder."""
    return topic_archive_stream(spark, _stream_path(root, "topic_records"), max_files_per_trigger=max_files_per_trigger)


def spool(spark: SparkSession, root: str) -> DataFrame:
    """The dropped log files' lines as a stream, read from their export in the warehouse folder."""
    return spool_line_stream(spark, _stream_path(root, "spool_lines"))


def _await(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def _tables(spark: SparkSession, root: str, name: str, tables, mode: str) -> DataFrame:
    job = DailyTablesJob(spark, work_dir(spark, name), tables, modes=[mode])
    _await(job.start(topic(spark, root)))
    return job.result(serving_tables(spark, root), mode)


def behavior_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour table after the topic: each key holds its latest window's count."""
    return table_of(_tables(spark, root, "behavior-count", ["daily_behavior"], "latest"), "daily_behavior")


def goods_sale_stream(spark: SparkSession, root: str) -> DataFrame:
    """Product table after the topic: each (date, product) holds its latest window's exact purchases."""
    return table_of(_tables(spark, root, "goods-sale", ["daily_goods"], "latest"), "daily_goods")


def store_visit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Store visit table after the topic: each (date, store) holds its latest window's events."""
    return table_of(_tables(spark, root, "store-visit", ["daily_store_visits"], "latest"), "daily_store_visits")


def store_sale_stream(spark: SparkSession, root: str) -> DataFrame:
    """Store revenue table after the topic: given rows plus one row per window, date and store."""
    return table_of(_tables(spark, root, "store-sale", ["daily_store_revenue"], "latest"), "daily_store_revenue")


def sale_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and visit tables from one stream, as (table_name, event_date, value)."""
    rows = _tables(spark, root, "sale-volume", ["daily_revenue", "daily_visits"], "latest")
    return rows.select("table_name", "event_date", "value")


def daily_tables_stream(spark: SparkSession, root: str) -> DataFrame:
    """All six tables kept as running totals by one query: (table_name, event_date, dim, value)."""
    return _tables(spark, root, "daily-tables", daily.ALL_TABLES, "running")


class DashboardRefresh(ServedTables):
    """After each batch of the six-table stream, write the dashboard document to a new folder.

    ``latest`` is the folder of the last refresh this process made.
    """

    def __init__(self, spark: SparkSession, warehouse: str, folder: str):
        super().__init__(spark, os.path.join(folder, "served"), serving_tables(spark, warehouse))
        self.folder = folder
        self.latest: str | None = None

    def __call__(self, job: DailyTablesJob, batch_id: int) -> None:
        super().__call__(job, batch_id)
        path = os.path.join(self.folder, f"{batch_id}-{uuid.uuid4().hex}")
        dashboard.write_document(self.document(), path)
        self.latest = path


def dashboard_stream(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard document as of the last micro-batch of the six-table stream."""
    folder = work_dir(spark, "dashboard-stream")
    refresh = DashboardRefresh(spark, root, os.path.join(folder, "dashboard"))
    job = DailyTablesJob(spark, folder, after_batch=refresh, modes=["running"])
    _await(job.start(topic(spark, root)))
    document = refresh.document()
    return spark.read.schema(document.schema).json(refresh.latest) if refresh.latest else document


def ingest_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Typed event table written by the topic ingestion stream (rejects go to its quarantine)."""
    job = IngestJob(spark, work_dir(spark, "ingest-topic"))
    _await(job.start(topic(spark, root)))
    return job.events()


def ingest_spool_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed event table written by the log-file ingestion stream."""
    job = IngestJob(spark, work_dir(spark, "ingest-spool"), "spool")
    _await(job.start(spool(spark, root)))
    return job.events()


def ingest_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed event table of raw log files, each file read once, byte for byte."""
    job = IngestJob(spark, work_dir(spark, "ingest-files"), "spool")
    _await(job.start(log_content_stream(spark, _stream_path(root, "spool_files"))))
    return job.events()


def publish_spool_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records published for every log line: (file_name, line_no, value)."""
    job = PublishJob(spark, work_dir(spark, "publish"))
    _await(job.start(spool(spark, root)))
    return job.published()


def goods_ranking_feed(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Every feed line printed for the whole topic: (window_start, goods_id, rank, line)."""
    job = RankingFeedJob(spark, work_dir(spark, "ranking-feed"), k=k)
    _await(job.start(topic(spark, root)))
    job.finish()
    return job.ranking()


def cart_reminders(spark: SparkSession, root: str, wait: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Shoppers to remind of products left in the cart for ``wait``: (phone, goods_id, carted_at, email, store_id, price)."""
    job = CartReminders(spark, work_dir(spark, "cart-reminders"), wait)
    _await(job.start(topic(spark, root)))
    return job.reminders()


def _window_totals(records: DataFrame) -> DataFrame:
    return daily.daily_totals(windows.assign_windows(events.parse_topic_records(records)), extra=["window_start"])


def window_totals_job(spark: SparkSession, root: str, **options) -> ClosingWindows:
    """A stream of the six daily tables' values per window, each given out when its window closes."""
    keys = "table_name string, event_date string, dim string"
    return ClosingWindows(spark, root, keys, MONEY_SUM_TYPE.simpleString(), _window_totals, **options)


def window_totals_on_close(spark: SparkSession, root: str) -> DataFrame:
    """Per-window values of the six daily tables, given out once each when the window closes.

    Rows with ``correction`` are to be added to a window given out before.
    """
    job = window_totals_job(spark, work_dir(spark, "on-close"))
    _await(job.start(topic(spark, root)))
    job.finish()
    end = (F.col("window_start") + F.expr(f"INTERVAL {windows.WINDOW}")).alias("window_end")
    rows = job.closed().withColumn("correction", F.lit(False)).unionByName(
        job.corrections().withColumn("correction", F.lit(True))
    )
    return rows.select("window_start", end, "table_name", "event_date", "dim", "value", "correction")
