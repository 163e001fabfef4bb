"""Audits and insights on small inputs with results worked out by hand. All events are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from cartflow.operators import audit, events
from cartflow.plans import batch, streams

DAY = dt.datetime(2026, 9, 1, 12, 0)


def line(goods="g1", behavior="buy", phone="p1", price="10.00", store="s1", date="2026-09-01", name="Ann"):
    return f"01,{name},30,F,{goods},{price},{store},{behavior},{phone},a@b.c,{date}"


def topic(spark, rows):
    """Records (partition, offset, seconds after noon, line)."""
    data = [
        (p, o, DAY + dt.timedelta(seconds=s), None, None if text is None else bytearray(text.encode())) for p,
        o,
        s,
        text in rows
    ]
    return spark.createDataFrame(
        data, "kafka_partition int, kafka_offset long, kafka_ts timestamp, record_key binary, value binary"
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("block", [100_000, 2])
def test_late_purchases(spark, monkeypatch, block):
    monkeypatch.setattr(audit, "OFFSETS", block)
    records = topic(spark, [
        (0, 1, 30, line()), (0, 2, 61, None), (0, 3, 10, line("g2")), (0, 4, 200, "junk"), (
            0, 6, 59, line("g3", "pv")
        ), (0, 9, 70, line("g4", "rebuy")),
        (1, 1, 5, line("g5")), (1, 2, 5, line("g6")),
    ])
    late = [(0, 3, DAY, "g2", 1), (0, 9, DAY + dt.timedelta(minutes=1), "g4", 80)]
    assert rows(audit.late_purchases(records)) == late
    assert rows(audit.late_purchases(records, dt.timedelta(seconds=30))) == late[1:]


def test_funnel(spark):
    steps = [
        ("a", "pv", 1), ("a", "cart", 1), ("a", "buy", 9), ("b", "cart", 1), ("b", "pv", 2), ("b", "buy", 3), ("c", "pv", 1), ("c", "buy", 2), ("c", "cart", 3),
        ("c", "pv", 9), ("", "pv", 1),
    ]
    data = [
        (0, k, s, line("g", behavior, phone)) for k, (phone, behavior, s) in enumerate(steps)
    ] + [(0, 99, 1, line("h", "buy", "a"))]
    assert rows(
        audit.goods_funnel(events.parse_topic_records(topic(spark, data)))
    ) == [("g", 3, 2, 1, 66.67, 33.33), ("h", 0, 0, 0, 0.0, 0.0)]


def test_store_conversion(spark):
    visits = spark.createDataFrame(
        [("d", "s1", 2.0), ("e", "s1", 1.9), ("d", "s2", None), ("d", "", 4.0)],
        "event_date string, store_id string, visits double",
    )
    revenue = spark.createDataFrame(
        [("d", "s1", 1.005), ("d", "s1", None), ("d", "s3", 2.0)], "event_date string, store_id string, revenue double"
    )
    found = rows(audit.store_conversion(visits, revenue))
    assert found == [("", 4, 0, 0.0, 0.0), ("s1", 3, 2, 1.01, 66.67), ("s2", 0, 0, 0.0, 0.0), ("s3", 0, 1, 2.0, 0.0)]


def test_repeated_deliveries_count_once(spark):
    records = topic(spark, [(0, 1, 9, line()), (0, 2, 5, line()), (0, 3, 1, line(price="10.0")), (0, 4, 1, "a,b")])
    spool = spark.createDataFrame(
        [("f", 1, "﻿" + line() + "\r", DAY), ("f", 2, line(name="ann"), DAY)],
        "file_name string, line_no int, line string, file_mtime timestamp",
    )
    found = {r.line: (r.arrival_ts, r.deliveries, str(r.price)) for r in events.unique_events(records, spool).collect()}
    assert found == {
        line(): (DAY, 3, "10.00"),
        line(price="10.0"): (DAY + dt.timedelta(seconds=1), 1, "10.00"),
        line(name="ann"): (DAY, 1, "10.00"),
    }


def test_reconciling(spark):
    parsed = events.parse_topic_records(topic(spark, [(0, 1, 1, line()), (0, 2, 2, line(behavior="pv"))]))
    table = lambda data, names: spark.createDataFrame(data, names)
    stored = {
        "daily_goods": table(
            [("2026-09-01", "g1", 3.0), ("x", "g1", 1.0)], "event_date string, goods_id string, units double"
        ),
        "daily_store_revenue": table(
            [("2026-09-01", "s1", 4.0), ("2026-09-01", "s1", 6.0)], "event_date string, store_id string, revenue double"
        ),
        "daily_visits": table([("2026-09-01", None)], "event_date string, visits double"),
    }
    found = {(r[0], r[1]): tuple(r[3:]) for r in audit.reconcile(stored, parsed).collect() if r.table_name in stored}
    assert found == {
        ("daily_goods", "2026-09-01"): (3.0, 1.0, 2.0, "different"),
        ("daily_goods", "x"): (1.0, None, None, "only_stored"),
        ("daily_store_revenue", "2026-09-01"): (10.0, 10.0, 0.0, "equal"),
        ("daily_visits", "2026-09-01"): (None, 2.0, None, "different"),
    }


def test_raw_log_files(spark, tmp_path):
    good = line().encode()
    files = {
        "a": b"\xef\xbb\xbf" + good + b"\r\n\njunk\n" + good,
        "empty": b"",
        "b": b"\n",
        "c": good.replace(b"Ann", b"\xe9\xef\xbb\xbf") + b"\n",
    }
    data = [(name, DAY, bytearray(content)) for name, content in files.items()]
    spark.createDataFrame(
        data, "file_name string, file_mtime timestamp, content binary"
    ).write.parquet(str(tmp_path / "spool_files.parquet"))
    found = {
        (r.file_name, r.line_no): (
            r.username, r.event_date
        ) for r in streams.ingest_log_files(spark, str(tmp_path)).collect()
    }
    assert found == {("a", 1): ("Ann", "2026-09-01"), ("a", 4): ("Ann", "2026-09-01"), ("c", 1): ("�﻿", "2026-09-01")}


def test_rebuilt_dashboard_counts_every_event(spark, sf001):
    document = batch.rebuild_dashboard(spark, sf001).first()
    total = batch.topic_events(spark, sf001).count() + batch.spool_events(spark, sf001).count()
    assert document.overview.totalPv == total
