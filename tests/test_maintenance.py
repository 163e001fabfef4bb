"""Maintenance jobs write new tables, never over existing ones, and repeating them changes nothing."""

from __future__ import annotations

import glob
import os

import pytest

from cartflow.plans import batch
from cartflow.plans.statements_sql import SQL_BY_QUERY
from cartflow.schema import daily_table_schema
from cartflow.sinks.merge import merge_table

from conftest import assert_same_rows, duckdb_rows


def _copy_tables(spark, source, target, names):
    for name in names:
        spark.read.parquet(
            os.path.join(source, f"{name}.parquet")
        ).write.parquet(os.path.join(target, f"{name}.parquet"))


def test_repeated_merge_equals_one_merge(spark, sf001, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    _copy_tables(spark, sf001, warehouse, ["topic_records", "daily_goods"])
    expected = duckdb_rows(sf001, SQL_BY_QUERY["upsert_daily_goods"])
    once = str(tmp_path / "once")
    first = batch.upsert_daily_goods(spark, warehouse, out_root=once).collect()
    assert_same_rows(first, expected, "first merge")
    # Merge the same new rows into the merged table: nothing changes.
    _copy_tables(spark, warehouse, once, ["topic_records"])
    second = batch.upsert_daily_goods(spark, once, out_root=str(tmp_path / "twice")).collect()
    assert_same_rows(second, expected, "second merge")


def test_merge_writes_only_the_dates_it_changes(spark, tmp_path):
    root, written = str(tmp_path), lambda: sorted(glob.glob(str(tmp_path / "*.dates" / "*" / "folder=*")))
    stored = [("2026-09-01", "1", 1.0), ("2026-09-02", "1", 2.0), ("2026/09/03", "1", 3.0), ("date", "x", 4.0), ("2026-09-02", "2", None)]
    schema = daily_table_schema("daily_goods")
    spark.createDataFrame(stored, schema).write.parquet(str(tmp_path / "daily_goods.parquet"))

    def merge(*rows):
        merge_table(spark, root, "daily_goods", spark.createDataFrame(rows, schema))
        return {(r.event_date, r.goods_id): r.units for r in batch.daily_table(spark, root, "daily_goods").collect()}

    table = {(d, g): n for d, g, n in stored}
    assert merge(("2026-09-02", "1", 5.0), ("2026-09-02", "3", 6.0)) == table | {("2026-09-02", "1"): 5.0, ("2026-09-02", "3"): 6.0}
    assert [os.path.basename(p) for p in written()] == ["folder=2026-09-02"]
    table |= {("2026-09-02", "1"): 5.0, ("2026-09-02", "3"): 6.0, ("2026-9-4", "7"): 1.0, ("date", "x"): 0.0, ("2026-10-01", "1"): 2.0}
    new = ("2026-9-4", "7", 1.0), ("date", "x", 0.0), ("2026-10-01", "1", 2.0)
    assert merge(*new) == merge(*new) == merge() == table
    assert batch.top_goods_days(spark, root).first().units == 6


def test_existing_tables_are_never_replaced(spark, sf001, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    _copy_tables(spark, sf001, warehouse, ["daily_store_revenue"])
    with pytest.raises(Exception):
        batch.compact_store_revenue(spark, warehouse, out_root=warehouse)
    assert spark.read.parquet(os.path.join(warehouse, "daily_store_revenue.parquet")).count() == len(
        duckdb_rows(sf001, "SELECT * FROM daily_store_revenue")
    )


def test_compaction_keeps_the_total(spark, sf001, tmp_path):
    once = batch.compact_store_revenue(spark, sf001, out_root=str(tmp_path / "once")).collect()
    assert_same_rows(once, duckdb_rows(sf001, SQL_BY_QUERY["compact_store_revenue"]), "compaction")


def test_backfill_quarantines_every_rejected_line(spark, sf001, tmp_path):
    target = str(tmp_path / "backfill")
    batch.daily_tables_backfill(spark, sf001, out_root=target)
    rejected = spark.read.parquet(os.path.join(target, "ingested")).where("status = 'rejected'")
    topic = rejected.where("source = 'topic'").count()
    spool = rejected.where("source = 'spool'").count()
    assert topic == len(duckdb_rows(sf001, SQL_BY_QUERY["rejected_event_lines"]))
    assert spool == len(duckdb_rows(sf001, SQL_BY_QUERY["rejected_spool_lines"]))


def test_dashboard_reads_the_rebuilt_tables(spark, sf001, tmp_path):
    target = str(tmp_path / "backfill")
    totals = {
        (
            r.table_name, r.event_date, r.dim
        ): float(r.value) for r in batch.daily_tables_backfill(spark, sf001, out_root=target).collect()
    }
    visits = sum(v for (table, *_), v in totals.items() if table == "daily_visits")
    assert batch.total_visits(spark, target).first()[0] == visits
    assert batch.dashboard_snapshot(spark, target).count() == 1


def test_merges_parse_the_topic_once(spark, sf001, tmp_path, monkeypatch):
    read = []

    def units(session, root):
        read.append(root)
        return batch.daily.running_daily_goods(batch.topic_events(session, root))

    monkeypatch.setattr(batch, "running_daily_goods", units)
    merged = batch.upsert_daily_goods(spark, sf001, out_root=str(tmp_path / "once"))
    assert read == [sf001] and "kafka_ts" not in merged._jdf.queryExecution().toString()
