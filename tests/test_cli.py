"""The command line runs the jobs end to end on a warehouse folder."""

from __future__ import annotations

import json
import os
import shutil

from cartflow.__main__ import QUERIES, main
from cartflow.plans import batch
from cartflow.plans.statements_sql import SQL_BY_QUERY
from cartflow.streaming.ingest import LogFilesJob

from conftest import assert_same_rows, duckdb_rows


def test_query_names_are_the_batch_queries():
    assert "top_goods" in QUERIES and "dashboard_overview" in QUERIES
    assert not set(QUERIES) & set(batch.INPUT_READERS)


def test_dashboard_and_stream_commands(spark, sf001, tmp_path):
    out = str(tmp_path / "dashboard")
    assert main(["dashboard", "--warehouse", sf001, "--out", out]) == 0
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    document = json.loads(open(os.path.join(out, files[0])).readline())
    assert set(document) == {"overview", "trend", "behavior", "storeSale", "goodsTop", "storeTop", "conversion"}

    archive = tmp_path / "archive"
    archive.mkdir()
    shutil.copy(os.path.join(sf001, "topic_records.parquet"), archive / "part-0.parquet")
    state = str(tmp_path / "state")
    tables = str(tmp_path / "tables")
    args = ["daily-stream", "--warehouse", sf001, "--state", state, "--archive", str(archive), "--out", tables]
    assert main(args) == 0
    # The dashboard reads the tables that the stream wrote.
    assert main(["dashboard", "--warehouse", tables, "--out", str(tmp_path / "again")]) == 0
    stored = spark.read.parquet(os.path.join(tables, "daily_visits.parquet")).collect()
    expected = [r for r in duckdb_rows(sf001, SQL_BY_QUERY["daily_tables_stream"]) if r[0] == "daily_visits"]
    assert_same_rows(stored, [(date, value) for _, date, _, value in expected], "daily_visits")


def test_reminders_are_listed(spark, sf001, tmp_path):
    (tmp_path / "archive").mkdir()
    shutil.copy(os.path.join(sf001, "topic_records.parquet"), tmp_path / "archive" / "part-0.parquet")
    args = ["cart-reminders", "--state", str(tmp_path / "state"), "--archive", str(tmp_path / "archive")]
    for out in ("first", "second"):
        assert main([*args, "--out", str(tmp_path / out)]) == 0
        listed = spark.read.parquet(str(tmp_path / out)).collect()
        assert_same_rows(listed, duckdb_rows(sf001, SQL_BY_QUERY["cart_reminders"]), out)


def test_log_files_of_any_size_are_taken_in(spark, tmp_path):
    """A made-up event and a header of too few fields."""
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.log").write_text("1,a,30,man,7,1.50,9,buy,1,e,2026-09-01\nrowkey,username\n")
    args = ["ingest-logs", "--drop-dir", str(tmp_path / "drop"), "--state", str(tmp_path / "state"), "--large-files"]
    assert main(args) == 0
    job = LogFilesJob(spark, str(tmp_path / "state"))
    assert [r.goods_id for r in job.events().collect()] == ["7"]
    assert [r.line for r in job.rejected().collect()] == ["rowkey,username"]
