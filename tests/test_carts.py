"""Reminders of products left in the cart are the same however the topic is cut, stopped and delivered again."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cartflow.plans import streams
from cartflow.plans.statements_sql import SQL_BY_QUERY
from cartflow.schema import TOPIC_RECORD
from cartflow.sources.topic import topic_archive_stream
from cartflow.streaming.carts import CartReminders

from conftest import assert_same_rows, duckdb_rows

START = dt.datetime(2026, 9, 1)


def record(offset: int, hours: float, line: str):
    return 0, offset, START + dt.timedelta(hours=hours), None, line.encode()


def line(behavior: str, phone: str = "1", goods: str = "7", row: int = 1) -> str:
    """A made-up event."""
    return f"{row},a,30,man,{goods},1.50,9,{behavior},{phone},e{row},2026-09-01"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql_statement(spark, folder, request):
    root = request.getfixturevalue(folder)
    expected = duckdb_rows(root, SQL_BY_QUERY["cart_reminders"])
    assert_same_rows(streams.cart_reminders(spark, root).collect(), expected, folder)
    assert expected


def plain(records, wait: float):
    first = {}
    for _, _, at, _, value in records:
        text = value.decode()
        first[text] = min(at, first.get(text, at))
    fields = {text: text.split(",") for text in first}
    carts = {}
    for text, f in fields.items():
        if f[7] == "cart" and f[8]:
            carts[f[8], f[4]] = max(carts.get((f[8], f[4]), (START, "")), (first[text], text))
    bought = {(f[8], f[4], first[text]) for text, f in fields.items() if "buy" in f[7]}
    until = max(first.values()) - dt.timedelta(hours=wait)
    return {
        (*key, at, fields[text][9])
        for key, (at, text) in carts.items()
        if at <= until and not any(b[:2] == key and b[2] >= at for b in bought)
    }


def listed(job):
    return {(r.phone, r.goods_id, r.carted_at, r.email) for r in job.reminders().collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_list_follows_every_batch(spark, tmp_path, seed):
    """Made-up events in any order, many delivered several times; the job starts anew for each file."""
    draw = random.Random(seed)
    texts = [
        line(draw.choice(["cart", "cart", "buy", "rebuy", "pv"]), draw.choice(["", "1", "2", "3"]), str(draw.randint(1, 5)), k)
        for k in range(60)
    ]
    records = [record(k, draw.randint(0, 60), draw.choice(texts)) for k in range(150)]
    folder, moved = tmp_path / "topic", 0
    for k in range(0, 150, 50):
        some = spark.createDataFrame(records[k : k + 50], TOPIC_RECORD).coalesce(1)
        some.write.mode("append").parquet(str(folder))
        job = CartReminders(spark, str(tmp_path / "job"), dt.timedelta(hours=12))
        job.start(topic_archive_stream(spark, str(folder))).awaitTermination()
        assert listed(job) == plain(records[: k + 50], 12)
        moved += len(listed(job))
    assert moved


def test_purchase_withdraws_a_reminder(spark, tmp_path):
    folder = str(tmp_path / "topic")
    job = CartReminders(spark, str(tmp_path / "job"))

    def after(*records):
        spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)
        job.start(topic_archive_stream(spark, folder)).awaitTermination()
        return [r.goods_id for r in job.reminders().collect()]

    assert after(record(0, 1, line("cart")), record(1, 24.9, line("pv", row=2))) == []
    assert after(record(2, 25, line("pv", "", row=3))) == ["7"]
    # The newest event turns out to be older, so a day has not passed yet.
    assert after(record(3, 2, line("pv", "", row=3))) == []
    assert after(record(4, 30, line("pv", row=4))) == ["7"]
    assert after(record(5, 31, line("buy", row=5))) == []


def test_a_clock_set_back_changes_nothing(spark, tmp_path):
    """Batches as the state store gives them, the second from a host whose clock is behind."""
    job = CartReminders(spark, str(tmp_path / "job"), dt.timedelta(hours=1))
    at = lambda hours: START + dt.timedelta(hours=hours)
    schema = "line string, since timestamp, first struct<arrival_ts: timestamp, batch_time: timestamp>, now timestamp"
    rows = [(line("cart"), at(90), (at(5), at(90)), at(90)), (line("buy", row=2), at(90), (at(6), at(90)), at(90))]
    job(spark.createDataFrame(rows, schema), 0)
    assert listed(job) == set()
    # The purchase came before the product was put in the cart.
    rows = [(line("buy", row=2), at(80), (at(4), at(80)), at(80)), (line("pv", row=3), at(80), (at(9), at(80)), at(80))]
    for _ in range(2):  # the second time is a repeated batch
        job(spark.createDataFrame(rows, schema), 1)
        assert listed(job) == {("1", "7", at(5), "e1")}
