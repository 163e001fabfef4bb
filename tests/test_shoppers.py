"""Shopper and demand tables against plain versions over small random events. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from pathlib import Path

import pytest

from cartflow.operators import demand, shoppers
from cartflow.session import shared_dir

START = dt.datetime(2026, 9, 3, 22, 0)
SCHEMA = (
    "line string, arrival_ts timestamp, username string, age int, sex string, goods_id string, "
    "price decimal(18,2), store_id string, behavior string, phone string, email string"
)


def invented(seed: int, n: int = 400, goods: int = 12, days: int = 25) -> list[dict]:
    draw = random.Random(seed)
    out = []
    for k in range(n):
        minutes = draw.choice([30 * draw.randint(0, 200), draw.randint(0, days * 1440)])
        out.append({
            "line": f"{draw.randint(0, 9)}-{k}",
            "arrival_ts": START + dt.timedelta(minutes=minutes, microseconds=draw.choice([0, 0, 1])),
            "username": f"n{k}",
            "age": draw.choice([None, k % 90]),
            "sex": draw.choice(["F", "M", ""]),
            "goods_id": f"g{min(draw.randint(0, goods), draw.randint(0, goods))}",
            "price": draw.choice([None, Decimal(draw.randint(-500, 9000)) / 100]),
            "store_id": draw.choice(["", "s1", "s1", "s1", "s2", "s3"]),
            "behavior": draw.choice(["buy", "buy", "buy", "rebuy", "pv", "Buy", "cart"]),
            "phone": draw.choice(["", "p0", "p0", "p0", *[f"p{i}" for i in range(25)]]),
            "email": f"e{k}",
        })
    return out


def frame(spark, events):
    return spark.createDataFrame([tuple(e.values()) for e in events], SCHEMA)


def share(part: int, whole: int) -> float:
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def by_phone(events):
    known = sorted((e for e in events if e["phone"]), key=lambda e: (e["phone"], e["arrival_ts"], e["line"]))
    return {phone: list(some) for phone, some in groupby(known, key=lambda e: e["phone"])}


def test_sessions(spark):
    events, expected = invented(1), []
    for phone, own in by_phone(events).items():
        visits = [[own[0]]]
        for event in own[1:]:
            if event["arrival_ts"] - visits[-1][-1]["arrival_ts"] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(event)
        for v in visits:
            first, last = v[0]["arrival_ts"], v[-1]["arrival_ts"]
            bought = sum("buy" in e["behavior"] for e in v)
            expected.append((phone, first, last, (last - first) // dt.timedelta(seconds=1), len(v), bought))
    assert rows(shoppers.sessions(frame(spark, events))) == sorted(expected, key=str)


def test_retention(spark):
    events, seen = invented(2), defaultdict(set)
    monday = lambda moment: moment.date() - dt.timedelta(days=moment.weekday())
    for phone, own in by_phone(events).items():
        cohort = monday(own[0]["arrival_ts"])
        for e in own:
            seen[cohort, (monday(e["arrival_ts"]) - cohort).days // 7].add(phone)
    expected = [(c, w, len(p), share(len(p), len(seen[c, 0]))) for (c, w), p in seen.items()]
    assert rows(shoppers.retention(frame(spark, events))) == sorted(expected, key=str)


@pytest.mark.parametrize("n", [0, 3, 60, 400])
def test_segments(spark, n):
    expected, events = [], invented(3, n)
    for phone, own in by_phone(events).items():
        bought = [e for e in own if "buy" in e["behavior"]]
        spend = sum((e["price"] or Decimal(0) for e in bought), Decimal(0))
        latest = max((e["arrival_ts"] for e in bought), default=None)
        details = [own[-1][c] for c in ("username", "age", "sex", "email", "arrival_ts")]
        expected.append([phone, *details, len(bought), spend, latest])
    buyers = [r for r in expected if r[6]]
    for r in expected:
        for at in (8, 6, 7):
            below = sum(b[at] < r[at] for b in buyers) if r[6] else None
            r.append(None if below is None else 1 + 5 * below // len(buyers))
    table = shoppers.customers(frame(spark, events)).checkpoint()
    assert rows(shoppers.segments(table)) == sorted(map(tuple, expected), key=str)


def together(events, k):
    buyers = defaultdict(set)
    for e in events:
        if e["phone"]:
            buyers[e["goods_id"]].add(e["phone"])
    expected = []
    for a in buyers:
        others = sorted((-len(buyers[a] & buyers[b]), b) for b in buyers if b != a and buyers[a] & buyers[b])
        expected += [(a, rank, b, -n, share(-n, len(buyers[a]))) for rank, (n, b) in enumerate(others[:k], 1)]
    return sorted(expected, key=str)


@pytest.mark.parametrize("few", [0, 4, 100])
def test_products_bought_together(spark, few):
    events = [e for e in invented(4, 300, goods=30) if "buy" in e["behavior"]]
    assert rows(shoppers.bought_together(frame(spark, events), k=3, few=few)) == together(events, 3)


@pytest.mark.parametrize("few", [3, None])
def test_products_bought_together_in_many_blocks(spark, monkeypatch, few):
    monkeypatch.setattr(shoppers, "BLOCK_ROWS", 40)
    monkeypatch.setattr(shoppers, "COUNTS_AT_ONCE", 30)
    events = [e for e in invented(8, 500, goods=40) if "buy" in e["behavior"]]
    assert rows(shoppers.bought_together(frame(spark, events), k=5, few=few)) == together(events, 5)
    assert rows(shoppers.bought_together(frame(spark, []), few=few)) == []


def test_products_bought_together_store_no_pairs(spark):
    """Ten invented shoppers each buy half of all products: four times the products make 16 times the pairs."""
    def stored(goods: int) -> int:
        draw = random.Random(9)
        bought = [(f"p{p}", f"g{g}") for p in range(10) for g in range(goods) if draw.random() < 0.5]
        folder = Path(shared_dir(spark).removeprefix("file:"))
        size = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
        before = size()
        found = shoppers.bought_together(spark.createDataFrame(bought, "phone string, goods_id string"))
        assert found.count() == 10 * len({g for _, g in bought})
        return size() - before

    few, many = stored(300), stored(1200)
    assert many < 6 * few


@pytest.mark.parametrize("n", [0, 40, 400])
def test_sales_gaps(spark, n):
    events = invented(5, n, goods=20)
    units = Counter((e["store_id"], e["goods_id"]) for e in events if e["behavior"] == "buy")
    stores, goods, total = Counter(), Counter(), sum(units.values())
    for (s, g), count in units.items():
        stores[s] += count
        goods[g] += count
    expected = []
    for s in stores:
        behind = sorted((units[s, g] * total - stores[s] * goods[g], g) for g in goods)
        for k, (_, g) in enumerate([b for b in behind if b[0] < 0][:4], 1):
            expected.append((s, k, g, units[s, g], stores[s] * goods[g] / total))
    assert rows(demand.sales_gaps(frame(spark, events), k=4)) == sorted(expected, key=str)


def test_forecast(spark):
    events = invented(6)
    today = max(e["arrival_ts"] for e in events).date()
    first = min(e["arrival_ts"] for e in events).date()
    bought = Counter((e["goods_id"], e["arrival_ts"].date()) for e in events if e["behavior"] == "buy")

    def weekly(goods, end):
        weights = {end - dt.timedelta(days=b): 0.5 ** (b / 9) for b in range(1, (end - first).days + 1)}
        return 7 * sum(bought[goods, day] * w for day, w in weights.items()) / sum(weights.values())

    test = today - dt.timedelta(days=7)
    expected = {
        g: (sum(n for (h, d), n in bought.items() if h == g and test <= d < today), weekly(g, test), weekly(g, today))
        for g in {g for g, d in bought if d < today}
    }
    found = {r.goods_id: tuple(r)[1:] for r in demand.demand_forecast(frame(spark, events), 9).collect()}
    assert found.keys() == expected.keys()
    assert all(found[g] == pytest.approx(expected[g]) for g in found)


def test_forecast_without_earlier_days(spark):
    assert demand.demand_forecast(frame(spark, [])).count() == 0
    events = [e | {"arrival_ts": START + dt.timedelta(days=k), "behavior": "buy"} for k, e in enumerate(invented(7, 3))]
    found = demand.demand_forecast(frame(spark, events)).collect()
    assert sum(r.test_units for r in found) == 2 and all(r.test_forecast == 0 for r in found)
    assert sum(r.next_forecast for r in found) == pytest.approx(7, abs=0.1)
