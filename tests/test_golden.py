"""Hand-written events and tables with results worked out by hand.

The twelve events below are made up for the test. They arrive in two one-minute windows: r08 lies
exactly on the boundary, r11 ('rebuy') separates the two purchase tests and r12 is an unknown
behaviour.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartflow.operators import daily, dashboard, events, serving, windows
from cartflow.schema import TOPIC_RECORD, daily_table_schema

GOLDEN = """\
10:00:01|r01,Ana,30,woman,g1,10.00,s1,pv,100,a@example.com,2024-03-01
10:00:05|r02,Ana,30,woman,g1,10.50,s1,buy,100,a@example.com,2024-03-01
10:00:10|r03,Ben,41,man,g1,20.25,s1,buy,101,b@example.com,2024-03-01
10:00:20|r04,Ben,41,man,g2,5.00,s2,buy,101,b@example.com,2024-03-01
10:00:30|r05,Cho,22,woman,g2,7.00,s2,cart,102,c@example.com,2024-03-02
10:00:40|r06,Cho,22,woman,g3,40.00,s2,buy,102,c@example.com,2024-03-02
10:00:59|r07,Dev,55,man,g3,9.00,s1,pv,103,d@example.com,2024-03-01
10:01:00|r08,Dev,55,man,g1,4.00,s1,buy,103,d@example.com,2024-03-01
10:01:10|r09,Ana,30,woman,g2,3.00,s2,fav,100,a@example.com,2024-03-02
10:01:20|r10,Ben,41,man,g3,8.00,s1,pv,101,b@example.com,2024-03-01
10:01:30|r11,Cho,22,woman,g2,6.00,s3,rebuy,102,c@example.com,2024-03-03
10:01:40|r12,Dev,55,man,g2,2.00,s3,view,103,d@example.com,2024-03-03
"""

W0 = dt.datetime(2024, 3, 3, 10, 0)
W1 = dt.datetime(2024, 3, 3, 10, 1)


def records(spark, lines, day=dt.date(2024, 3, 3)):
    rows = []
    for offset, item in enumerate(lines):
        clock, text = item.split("|", 1) if item is not None and "|" in item else ("10:00:00", item)
        h, m, s = (int(x) for x in clock.split(":"))
        ts = dt.datetime.combine(day, dt.time(h, m, s))
        value = None if text is None else bytearray(text.encode("utf-8"))
        rows.append((0, offset, ts, None, value))
    return spark.createDataFrame(rows, TOPIC_RECORD)


@pytest.fixture(scope="module")
def golden(spark):
    return events.parse_topic_records(records(spark, GOLDEN.strip().splitlines()))


def as_dict(df, keys, measure):
    return {tuple(r[k] for k in keys): r[measure] for r in df.collect()}


def test_behavior_counts_per_window(golden):
    got = as_dict(windows.behavior_counts(golden), ["window_start", "event_date", "behavior"], "events")
    assert got == {
        (W0, "2024-03-01", "buy"): 3, (W1, "2024-03-01", "buy"): 1,
        (W0, "2024-03-01", "pv"): 2, (W1, "2024-03-01", "pv"): 1,
        (W0, "2024-03-02", "buy"): 1, (W0, "2024-03-02", "cart"): 1,
        (W1, "2024-03-02", "fav"): 1, (W1, "2024-03-03", "rebuy"): 1, (W1, "2024-03-03", "view"): 1,
    }


def test_goods_and_store_measures_per_window(golden):
    assert as_dict(windows.goods_units(golden), ["window_start", "event_date", "goods_id"], "units") == {
        (W0, "2024-03-01", "g1"): 2, (W1, "2024-03-01", "g1"): 1,
        (W0, "2024-03-01", "g2"): 1, (W0, "2024-03-02", "g3"): 1,
    }
    assert as_dict(windows.store_revenue(golden), ["window_start", "event_date", "store_id"], "revenue") == {
        (W0, "2024-03-01", "s1"): Decimal("30.75"), (W1, "2024-03-01", "s1"): Decimal("4.00"),
        (W0, "2024-03-01", "s2"): Decimal("5.00"), (W0, "2024-03-02", "s2"): Decimal("40.00"),
        (W1, "2024-03-03", "s3"): Decimal("6.00"),
    }
    assert as_dict(windows.store_visits(golden), ["window_start", "event_date", "store_id"], "visits") == {
        (W0, "2024-03-01", "s1"): 4, (W1, "2024-03-01", "s1"): 2, (W0, "2024-03-01", "s2"): 1,
        (W0, "2024-03-02", "s2"): 2, (W1, "2024-03-02", "s2"): 1, (W1, "2024-03-03", "s3"): 2,
    }
    rv = windows.revenue_and_visits(golden).collect()
    assert {(r.window_start, r.event_date): (r.revenue, r.visits) for r in rv} == {
        (W0, "2024-03-01"): (Decimal("35.75"), 5), (W1, "2024-03-01"): (Decimal("4.00"), 2),
        (W0, "2024-03-02"): (Decimal("40.00"), 2), (W1, "2024-03-02"): (Decimal("0.00"), 1),
        (W1, "2024-03-03"): (Decimal("6.00"), 2),
    }


def test_running_and_latest_daily_tables(golden):
    assert as_dict(daily.running_daily_goods(golden), ["event_date", "goods_id"], "units") == {
        ("2024-03-01", "g1"): 3, ("2024-03-01", "g2"): 1, ("2024-03-02", "g3"): 1,
    }
    latest = windows.latest_window_values(windows.store_visits(golden), ["event_date", "store_id"], ["visits"])
    assert as_dict(latest, ["event_date", "store_id"], "visits") == {
        ("2024-03-01", "s1"): 2, ("2024-03-01", "s2"): 1, ("2024-03-02", "s2"): 1, ("2024-03-03", "s3"): 2,
    }
    dates = daily.running_daily_revenue_visits(golden).collect()
    assert {r.event_date: (r.revenue, r.visits) for r in dates} == {
        "2024-03-01": (Decimal("39.75"), 7), "2024-03-02": (Decimal("40.00"), 3), "2024-03-03": (Decimal("6.00"), 2),
    }
    latest_dates = windows.latest_window_values(windows.revenue_and_visits(golden), ["event_date"], ["revenue", "visits"])
    assert {r.event_date: (r.revenue, r.visits) for r in latest_dates.collect()} == {
        "2024-03-01": (Decimal("4.00"), 2), "2024-03-02": (Decimal("0.00"), 1), "2024-03-03": (Decimal("6.00"), 2),
    }


def test_long_form_totals_equal_the_per_table_jobs(golden):
    long = {(r.table_name, r.event_date, r.dim): r.value for r in daily.daily_totals(golden).collect()}
    assert long[("daily_store_revenue", "2024-03-03", "s3")] == Decimal("6.00")
    assert long[("daily_revenue", "2024-03-02", None)] == Decimal("40.00")
    assert long[("daily_visits", "2024-03-01", None)] == Decimal("7.00")
    assert long[("daily_behavior", "2024-03-03", "rebuy")] == Decimal("1.00")
    assert ("daily_goods", "2024-03-03", "g2") not in long


def test_window_ranking_cut_and_uncut(golden):
    uncut = {(r.window_start, r.goods_id): (r.units, r.rank) for r in windows.window_goods_ranking(golden, None).collect()}
    assert uncut == {
        (W0, "g1"): (2, 1), (W0, "g2"): (1, 2), (W0, "g3"): (1, 3), (W1, "g1"): (1, 1), (W1, "g2"): (1, 2),
    }
    cut = {(r.window_start, r.goods_id) for r in windows.window_goods_ranking(golden, 2).collect()}
    assert (W0, "g3") not in cut and len(cut) == 4


def _tables_from(spark, golden, mode):
    """Serving tables as the documented jobs (running) or the deployed jobs (latest) leave them."""
    if mode == "running":
        b = daily.running_daily_behavior(golden)
        g = daily.running_daily_goods(golden)
        v = daily.running_daily_store_visits(golden)
        d = daily.running_daily_revenue_visits(golden)
        r = daily.running_daily_store_revenue(golden)
    else:
        b = windows.latest_window_values(windows.behavior_counts(golden), ["event_date", "behavior"], ["events"])
        g = windows.latest_window_values(windows.goods_units(golden), ["event_date", "goods_id"], ["units"])
        v = windows.latest_window_values(windows.store_visits(golden), ["event_date", "store_id"], ["visits"])
        d = windows.latest_window_values(windows.revenue_and_visits(golden), ["event_date"], ["revenue", "visits"])
        r = windows.store_revenue(golden)
    dbl = lambda df, *cols: df.select(*cols[:-1], F.col(cols[-1]).cast("double").alias(cols[-1]))
    return {
        "daily_behavior": dbl(b, "event_date", "behavior", "events"),
        "daily_goods": dbl(g, "event_date", "goods_id", "units"),
        "daily_store_visits": dbl(v, "event_date", "store_id", "visits"),
        "daily_store_revenue": dbl(r, "event_date", "store_id", "revenue"),
        "daily_revenue": dbl(d, "event_date", "revenue"),
        "daily_visits": dbl(d, "event_date", "visits"),
    }


@pytest.mark.parametrize(
    "mode, basis, overview, shares, rates, goods, stores",
    [
        ("running", "events", (12, 85.75, 50.0, 14.29), [30.0, 50.0, 10.0, 10.0, 0.0], (10.0, 10.0),
         [("g1", 3), ("g2", 1), ("g3", 1)], [("s1", 6), ("s2", 4), ("s3", 2)]),
        ("latest", "rows", (5, 10.0, 100.0, 2.0), [20.0, 40.0, 20.0, 20.0, 0.0], (20.0, 20.0),
         [("g1", 1), ("g2", 1), ("g3", 1)], [("s1", 2), ("s2", 2), ("s3", 2)]),
    ],
)
def test_dashboard_documented_and_as_deployed(spark, golden, mode, basis, overview, shares, rates, goods, stores):
    tables = _tables_from(spark, golden, mode)
    doc = dashboard.dashboard_document(tables, basis=basis).first()
    assert (doc.overview.totalPv, doc.overview.totalSale, doc.overview.buyRate) == overview[:3]
    if basis == "rows":
        assert doc.overview.avgPrice == overview[3]
    assert [b.value for b in doc.behavior] == shares
    assert (doc.conversion.cartRate, doc.conversion.favRate) == rates
    assert [(x.goodsId, x.sales) for x in doc.goodsTop] == goods
    assert [(x.storeId, x.visits) for x in doc.storeTop] == stores
    assert [(x.storeId, x.sale) for x in doc.storeSale] == [("s2", 45.0), ("s1", 34.75), ("s3", 6.0)]


def test_average_order_uses_row_count_and_rounds_half_up(spark, golden):
    fig = serving.figures(serving.long_form(_tables_from(spark, golden, "running")))
    row = fig.select(serving.avg_order_value_expr().alias("a"), serving.buy_rate_expr("events").alias("b")).first()
    # 85.75 revenue over 4 stored store-revenue rows; 6 purchase events over 12 visits.
    assert (row.a, row.b) == (21.44, 50.0)


# Each case changes one field of a made-up line; None means the line is rejected.
BASE = "r,U,30,man,g1,1.50,s1,buy,100,u@example.com,2024-03-01"
CASES = [
    ("two trailing commas", BASE + ",,", "2024-03-01"),
    ("empty date", BASE.rsplit(",", 1)[0] + ",", None),
    ("a twelfth field", BASE + ",x", None),
    ("empty line", "", None),
    ("commas only", ",,,,,,,,,,", None),
    ("quoted name with a comma", BASE.replace("U", '"U,V"', 1), None),
    ("empty store", BASE.replace(",s1,", ",,"), "2024-03-01"),
    ("space after the date", BASE + " ", "2024-03-01 "),
    ("header line", ",".join(["rowkey", "username", "age", "sex", "goods_id", "price", "store_id", "behavior", "phone", "email", "event_date"]), "event_date"),
    ("carriage return", BASE + "\r", "2024-03-01\r"),
    ("commas before a carriage return", BASE + ",,\r", None),
]


@pytest.mark.parametrize("label, line, date", CASES, ids=[c[0] for c in CASES])
def test_malformed_lines(spark, label, line, date):
    recs = records(spark, [line])
    parsed = events.parse_topic_records(recs).collect()
    rejected = events.rejected_topic_records(recs).collect()
    assert len(parsed) + len(rejected) == 1
    if date is None:
        assert not parsed and rejected[0].reason == "field_count"
    else:
        assert parsed[0].event_date == date


def test_field_types_and_purchase_tests(spark):
    lines = [
        "a,U,' 31',man,g,abc,s,pv,1,e,d",
        "b,U, 31 ,man,g, 19.90,s,BUY,1,e,d",
        "c,U,25.5,man,g,12.345,s,buy ,1,e,d",
        "d,U,-1,man,g,1e3,s,rebuy,1,e,d",
        "e,U,99999999999,man,g,NaN,s,Buy,1,e,d",
        "f,U,+7,man,g,-5.00,s,buy,1,e,d",
    ]
    got = {r.rowkey: (r.age, r.price) for r in events.parse_topic_records(records(spark, lines)).collect()}
    assert got == {
        "a": (None, None), "b": (31, Decimal("19.90")), "c": (None, Decimal("12.35")),
        "d": (-1, Decimal("1000.00")), "e": (None, None), "f": (7, Decimal("-5.00")),
    }
    parsed = events.parse_topic_records(records(spark, lines))
    assert {r.kafka_offset for r in events.purchase_events_exact(parsed).collect()} == {5}
    assert {r.kafka_offset for r in events.purchase_events_containing(parsed).collect()} == {2, 3, 5}
    revenue = {r.kafka_offset: r.revenue for r in events.event_revenue_rows(parsed).collect()}
    assert revenue == {0: Decimal("0.00"), 1: Decimal("0.00"), 2: Decimal("12.35"), 3: Decimal("1000.00"),
                       4: Decimal("0.00"), 5: Decimal("-5.00")}


def test_null_value_is_quarantined(spark):
    recs = records(spark, [None])
    assert events.parse_topic_records(recs).count() == 0
    row = events.rejected_topic_records(recs).first()
    assert (row.line, row.n_fields, row.reason) == (None, None, "null_value")


def test_encoded_lines_parse_back(spark):
    lines = [BASE, "x,  Zoë ,,woman,g,,s,pv,1,e,2024-03-01", BASE.replace("1.50", "-0.5")]
    parsed = events.parse_topic_records(records(spark, lines))
    encoded = events.encode_event_lines(parsed)
    again = events.parse_topic_records(
        encoded.select(
            F.lit(0).alias("kafka_partition"), "kafka_offset", F.current_timestamp().alias("kafka_ts"),
            F.lit(None).cast("binary").alias("record_key"), "value",
        )
    )
    cols = list(events.EVENT_VALUE_COLUMNS)
    assert sorted(parsed.select(*cols).collect()) == sorted(again.select(*cols).collect())
    assert all(r.line.count(",") == 10 for r in encoded.collect())


def _table(spark, name, rows):
    return spark.createDataFrame(rows, daily_table_schema(name))


def test_empty_tables_give_zeros(spark):
    tables = {name: _table(spark, name, []) for name in
              ("daily_behavior", "daily_goods", "daily_store_revenue", "daily_store_visits", "daily_revenue", "daily_visits")}
    doc = dashboard.dashboard_document(tables).first()
    assert (doc.overview.totalPv, doc.overview.totalSale, doc.overview.buyRate) == (0, 0.0, 0.0)
    assert [b.value for b in doc.behavior] == [0.0] * 5
    assert doc.goodsTop == [] and doc.storeTop == [] and doc.storeSale == []
    assert doc.trend.dates == [] and doc.trend.pv == []


def test_buy_rate_without_purchases(spark):
    visits = _table(spark, "daily_visits", [("2024-03-01", 10.0)])
    facts = serving.long_form({
        "daily_visits": visits,
        "daily_store_revenue": _table(spark, "daily_store_revenue", []),
        "daily_behavior": _table(spark, "daily_behavior", []),
    })
    fig = serving.figures(facts)
    assert fig.select(serving.buy_rate_expr("rows")).first()[0] == 10.0
    assert fig.select(serving.buy_rate_expr("events")).first()[0] == 0.0


def test_visits_with_revenue_and_trend(spark):
    visits = _table(spark, "daily_visits", [(f"2024-03-{d:02d}", float(d)) for d in (1, 2, 4, 5, 7, 8, 10, 11, 13)])
    revenue = _table(spark, "daily_revenue", [("2024-03-13", 1.005), ("2024-03-14", 9.0)])
    joined = {r.event_date: (r.visits, r.revenue) for r in serving.visits_with_revenue(visits, revenue).collect()}
    assert joined["2024-03-13"] == (13, 1.005) and joined["2024-03-01"] == (1, 0.0) and "2024-03-14" not in joined
    trend = serving.recent_trend(serving.visits_with_revenue(visits, revenue)).orderBy("position").collect()
    assert [r.event_date[-2:] for r in trend] == ["04", "05", "07", "08", "10", "11", "13"]
    assert [r.position for r in trend] == list(range(1, 8)) and trend[0].label == "03/04"


def test_ties_break_on_key_and_shares_round_half_up(spark):
    goods = _table(spark, "daily_goods", [("2024-03-01", f"g{i:02d}", 5.0) for i in range(12, 0, -1)])
    assert [r.goods_id for r in serving.top_goods(goods).orderBy("rank").collect()] == [f"g{i:02d}" for i in range(1, 11)]
    behavior = _table(spark, "daily_behavior", [("d", "pv", 15.0), ("d", "cart", 1.0), ("d", "BUY", 4.0)])
    shares = {r.behavior: r.share for r in serving.behavior_share(serving.figures(serving.long_form({"daily_behavior": behavior}))).collect()}
    assert shares == {"pv": 93.8, "buy": 0.0, "cart": 6.3, "fav": 0.0, "scan": 0.0}


def test_leaderboard_tiers_and_separators(spark):
    stores = _table(spark, "daily_store_visits", [("d", f"s{i}", float(1000 * i + 204)) for i in range(1, 6)])
    rows = serving.leaderboard(serving.top_stores(stores), "visits").orderBy("rank").collect()
    assert [(r.tier, r.display) for r in rows] == [("1", "5,204"), ("2", "4,204"), ("3", "3,204"), ("other", "2,204"), ("other", "1,204")]


def test_global_ranking_numbers_every_row(spark):
    revenue = _table(spark, "daily_store_revenue", [(f"d{i % 7}", f"s{i % 13}", float(i % 17)) for i in range(500)] + [("d", "s", None)])
    ranked = serving.store_days_by_revenue(revenue.repartition(5)).collect()
    assert sorted(r.rank for r in ranked) == list(range(1, 502))
    by_rank = sorted(ranked, key=lambda r: r.rank)
    keys = [(-r.revenue if r.revenue is not None else float("inf"), r.event_date, r.store_id) for r in by_rank]
    assert keys == sorted(keys)


def test_upsert_replaces_and_is_idempotent(spark):
    stored = _table(spark, "daily_goods", [("2026/07/04", "g1", 1.0), ("2026-07-04", "g1", 2.0), ("2026-07-05", "g2", None)])
    new = _table(spark, "daily_goods", [("2026-07-04", "g1", 7.0), ("2026-07-06", "g3", 1.0)])
    once = daily.upsert(stored, new, ["event_date", "goods_id"])
    twice = daily.upsert(once, new, ["event_date", "goods_id"])
    expected = [("2026-07-04", "g1", 7.0), ("2026-07-05", "g2", None), ("2026-07-06", "g3", 1.0), ("2026/07/04", "g1", 1.0)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(expected, key=str)


def test_collated_keys_fold_like_the_serving_database(spark):
    from cartflow.functions.keys import collate_keys

    behavior = _table(spark, "daily_behavior", [("d", "buy", 1.0), ("d", "BUY", 2.0), ("d", "buy ", 3.0), ("d", "pv", 5.0)])
    exact = {r.behavior: r.events for r in serving.behavior_totals(behavior).collect()}
    assert exact == {"buy": 1, "BUY": 2, "buy ": 3, "pv": 5}
    folded = {r.behavior.lower().strip(): r.events for r in serving.behavior_totals(collate_keys(behavior, ["behavior"])).collect()}
    assert folded == {"buy": 6, "pv": 5}


def test_strict_dates_reject_odd_spellings(spark):
    lines = [BASE, BASE.replace("2024-03-01", "2024/03/01"), BASE.replace("2024-03-01", "2024-3-1"),
             BASE.replace("2024-03-01", "2024-02-30"), BASE + " "]
    recs = records(spark, lines)
    assert [r.kafka_offset for r in events.parse_topic_records(recs, strict_dates=True).collect()] == [0]
    rejected = events.rejected_topic_records(recs, strict_dates=True).collect()
    assert sorted((r.kafka_offset, r.reason) for r in rejected) == [(1, "bad_date"), (2, "bad_date"), (3, "bad_date"), (4, "bad_date")]
    assert events.parse_topic_records(recs).count() == 5


def test_published_records_are_raw_lines_without_key(spark):
    from cartflow.sinks.topic import event_records

    parsed = events.parse_topic_records(records(spark, [BASE]))
    row = event_records(parsed).first()
    assert row.key is None and bytes(row.value).decode() == BASE


def test_processing_time_puts_a_batch_in_one_window(spark, golden):
    stamped = windows.stamp_processing_time(golden)
    counts = windows.behavior_counts(stamped).collect()
    assert len({r.window_start for r in counts}) == 1
    assert sum(r.events for r in counts) == 12


def test_dashboard_display_labels(spark, golden):
    tables = _tables_from(spark, golden, "running")
    labels = {"pv": "Page views", "buy": "Purchases"}
    doc = dashboard.dashboard_document(tables, labels=labels).first()
    assert [b.name for b in doc.behavior] == ["Page views", "Purchases", "cart", "fav", "scan"]


def test_collated_merge_replaces_keys_the_database_would_fold(spark):
    from cartflow.functions.keys import collate_keys

    stored = _table(spark, "daily_behavior", [("d", "BUY ", 1.0), ("d", "pv", 2.0)])
    new = _table(spark, "daily_behavior", [("d", "buy", 5.0)])
    keys = ["event_date", "behavior"]
    exact = daily.upsert(stored, new, keys)
    assert sorted((r.behavior, r.events) for r in exact.collect()) == [("BUY ", 1.0), ("buy", 5.0), ("pv", 2.0)]
    folded = daily.upsert(collate_keys(stored, ["behavior"]), collate_keys(new, ["behavior"]), keys)
    assert sorted((r.behavior, r.events) for r in folded.collect()) == [("buy", 5.0), ("pv", 2.0)]
