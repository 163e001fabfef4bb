"""Command line: run a job on a warehouse folder, e.g. with ``spark-submit -m cartflow`` or
``python -m cartflow``.

    python -m cartflow backfill --warehouse /data/retail --out /data/retail/v2
    python -m cartflow dashboard --warehouse /data/retail --out /data/dashboard/2026-09-30
    python -m cartflow daily-stream --warehouse /data/retail --state /data/streams/daily \\
        --kafka-servers broker:9092 --topic shop-events
    python -m cartflow cart-reminders --state /data/streams/carts --archive /data/topic --out /data/reminders/2026-09-30
    python -m cartflow ingest-logs --drop-dir /data/drop --state /data/streams/logs --archive-dir /data/done
    python -m cartflow query top_goods --warehouse /data/retail --show 10

Streaming commands run until the input available now is consumed (``--continuous`` keeps them
running with a processing-time trigger). The session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from cartflow.plans import batch
from cartflow.session import apply_job_settings
from cartflow.sinks.tables import write_table
from cartflow.sources.spool import log_file_stream, read_log_dir
from cartflow.sources.topic import topic_archive_stream, topic_stream
from cartflow.streaming.carts import CartReminders
from cartflow.streaming.daily_tables import DailyTablesJob, table_of
from cartflow.streaming.ingest import IngestJob, LogFilesJob
from cartflow.streaming.served import ServedTables

QUERIES = sorted(
    name
    for name in dir(batch)
    if not name.startswith("_")
    and name not in batch.INPUT_READERS
    and callable(getattr(batch, name))
    and getattr(getattr(batch, name), "__module__", "") == batch.__name__
)


def _trigger(args) -> dict:
    return {"processingTime": args.every} if args.continuous else {"availableNow": True}


def _records(spark: SparkSession, args):
    if args.kafka_servers:
        return topic_stream(spark, args.kafka_servers, args.topic, args.starting_offsets, args.max_offsets)
    return topic_archive_stream(spark, args.archive, "*.parquet")


def _topic_arguments(p: argparse.ArgumentParser) -> None:
    p.add_argument("--kafka-servers")
    p.add_argument("--topic")
    p.add_argument("--starting-offsets", default="earliest")
    p.add_argument("--max-offsets", type=int)
    p.add_argument("--archive", help="topic record archive folder, when not reading Kafka")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartflow", description="Retail event analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("backfill", help="rebuild the six daily tables from topic records and log lines")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--out", required=True, help="new folder for the rebuilt tables")

    p = sub.add_parser("dashboard", help="write the dashboard document as JSON")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--out", required=True, help="new folder for the document")

    p = sub.add_parser("daily-stream", help="keep the daily tables from the event topic")
    p.add_argument("--warehouse", required=True, help="folder with the starting daily tables")
    p.add_argument("--state", required=True, help="the job's own folder (sums, checkpoint, quarantine)")
    p.add_argument("--out", help="folder for the six tables: new ones once the input has been read, or kept up to date if --continuous")
    p.add_argument("--mode", choices=["running", "latest"], default="running")
    _topic_arguments(p)
    p.add_argument("--continuous", action="store_true")
    p.add_argument("--every", default="1 minute")

    p = sub.add_parser("cart-reminders", help="list shoppers to remind of products left in the cart")
    p.add_argument("--state", required=True, help="the job's own folder; the next run goes on from there")
    p.add_argument("--out", required=True, help="new folder for the list as of this run")
    p.add_argument("--hours", type=float, default=24, help="how long a product must have been in the cart")
    _topic_arguments(p)

    p = sub.add_parser("ingest-logs", help="ingest log files dropped into a directory")
    p.add_argument("--drop-dir", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--archive-dir")
    p.add_argument("--large-files", action="store_true", help="read each file with many tasks; keep to it for a --state")
    p.add_argument("--continuous", action="store_true")
    p.add_argument("--every", default="1 minute")

    p = sub.add_parser("query", help="run one batch query and show or save its rows")
    p.add_argument("name", choices=QUERIES)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--out", help="new folder to write the rows to as Parquet")

    args = parser.parse_args(argv)
    if args.command in ("daily-stream", "cart-reminders") and not args.kafka_servers and not args.archive:
        parser.error("give --kafka-servers and --topic, or --archive")
    spark = apply_job_settings(SparkSession.builder.appName(f"cartflow-{args.command}").getOrCreate())

    if args.command == "backfill":
        batch.daily_tables_backfill(spark, args.warehouse, out_root=args.out).groupBy("table_name").count().show()
    elif args.command == "dashboard":
        batch.dashboard_snapshot(spark, args.warehouse, out_dir=args.out).show(truncate=False)
    elif args.command == "daily-stream":
        refresh = None
        if args.continuous and args.out:
            if args.mode != "running":
                parser.error("--continuous writes running totals only")
            served = ServedTables(spark, f"{args.state}/served", batch.serving_tables(spark, args.warehouse))

            def refresh(job: DailyTablesJob, batch_id: int) -> None:
                served(job, batch_id)
                served.write_tables(args.out, args.warehouse)

        job = DailyTablesJob(spark, args.state, after_batch=refresh)
        job.start(_records(spark, args), _trigger(args)).awaitTermination()
        rows = job.result(batch.serving_tables(spark, args.warehouse), args.mode)
        for name in job.tables if args.out and not args.continuous else ():
            write_table(table_of(rows, name), args.out, name)
    elif args.command == "cart-reminders":
        job = CartReminders(spark, args.state, dt.timedelta(hours=args.hours))
        job.start(_records(spark, args)).awaitTermination()
        job.reminders().write.parquet(args.out)
    elif args.command == "ingest-logs":
        if args.large_files:
            job = LogFilesJob(spark, args.state)
            found = log_file_stream(spark, args.drop_dir, archive_dir=args.archive_dir)
        else:
            job = IngestJob(spark, args.state, "spool")
            found = read_log_dir(spark, args.drop_dir, streaming=True, archive_dir=args.archive_dir)
        job.start(found, _trigger(args)).awaitTermination()
    elif args.command == "query":
        rows = getattr(batch, args.name)(spark, args.warehouse)
        if args.out:
            rows.write.parquet(args.out)
        else:
            rows.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
