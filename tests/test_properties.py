"""Laws between the metrics, checked on generated events, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartflow.operators import daily, events, windows
from cartflow.plans import batch
from cartflow.schema import TOPIC_RECORD, daily_table_schema
from cartflow.streaming.daily_tables import DailyTablesJob

# Made-up field values, odd ones included: unknown and mis-cased behaviours, an empty store, a
# date with a trailing space, prices that do not parse.
BEHAVIORS = ["pv", "buy", "cart", "fav", "scan", "rebuy", "BUY", "buy ", ""]
DATES = ["2026-09-01", "2026-09-02", "2026/09/02", "2026-09-03 "]
STORES = ["400001", "906001", ""]
GOODS = ["718204", "1000001", "1000002"]
PRICES = ["10.00", "0.01", "12.345", "-5.00", "abc", "", "1e3"]

event_line = st.tuples(
    st.sampled_from(GOODS), st.sampled_from(PRICES), st.sampled_from(STORES), st.sampled_from(BEHAVIORS),
    st.sampled_from(DATES), st.integers(min_value=0, max_value=3 * 3600), st.booleans(),
)


def _records(spark, draws):
    base = dt.datetime(2026, 9, 3, 10, 0)
    rows = []
    for offset, (goods, price, store, behavior, date, second, malformed) in enumerate(draws):
        line = f"r{offset},U,30,man,{goods},{price},{store},{behavior},1,u@example.com,{date}"
        if malformed:
            line += ",extra"
        rows.append((offset % 3, offset, base + dt.timedelta(seconds=second), None, bytearray(line.encode())))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _sum_by(df, keys, measure):
    return {tuple(r[k] for k in keys): r["s"] for r in df.groupBy(*keys).agg(F.sum(measure).alias("s")).collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event_line, min_size=1, max_size=60))
def test_metric_laws(spark, draws):
    parsed = events.parse_topic_records(_records(spark, draws))
    keys = ["window_start", "event_date"]
    by_behavior = _sum_by(windows.behavior_counts(parsed), keys, "events")
    by_store = _sum_by(windows.store_visits(parsed), keys, "visits")
    both = windows.revenue_and_visits(parsed)
    assert by_behavior == by_store == _sum_by(both, keys, "visits")
    store_revenue = _sum_by(windows.store_revenue(parsed), keys, "revenue")
    date_revenue = _sum_by(both, keys, "revenue")
    assert set(store_revenue) <= set(date_revenue)
    assert all(store_revenue.get(k, 0) == v for k, v in date_revenue.items())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event_line, min_size=1, max_size=60), st.sampled_from(["1 minute", "7 minutes", "1 hour"]))
def test_running_totals_do_not_depend_on_window_length(spark, draws, duration):
    parsed = events.parse_topic_records(_records(spark, draws))
    direct = {(r.event_date, r.store_id): r.visits for r in daily.running_daily_store_visits(parsed).collect()}
    folded = windows.running_totals(windows.store_visits(parsed, duration), ["event_date", "store_id"], ["visits"])
    assert direct == {(r.event_date, r.store_id): r.visits for r in folded.collect()}
    long = {(r.table_name, r.event_date, r.dim): r.value for r in daily.daily_totals(parsed).collect()}
    assert {k[1:]: int(v) for k, v in long.items() if k[0] == "daily_store_visits"} == direct


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


READ_ONLY_JOBS = [
    "parse_event_lines", "running_daily_behavior", "running_daily_store_revenue", "latest_minute_daily_goods",
    "top_goods_per_minute", "goods_counts_per_minute_uncut", "dashboard_overview", "conversion_rates",
    "visits_with_revenue", "recent_trend", "top_goods", "top_goods_days", "behavior_share", "encode_event_lines",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_stay_in_the_jvm_without_cross_joins(spark, sf001, name):
    plan = _plan(getattr(batch, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(batch.running_daily_behavior(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan
    plan = _plan(batch.top_goods(spark, sf001))
    assert "ReadSchema: struct<goods_id:string,units:double>" in plan


def test_window_ranking_limits_each_window_before_sorting(spark, sf001):
    plan = _plan(batch.top_goods_per_minute(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_line_is_split_once(spark, sf001):
    plan = _plan(batch.running_daily_behavior(spark, sf001))
    physical = plan.split("== Physical Plan ==")[1]
    assert physical.count("split(") == 1


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event_line, min_size=2, max_size=40), st.lists(st.integers(min_value=0, max_value=3), min_size=40, max_size=40))
def test_folding_batches_equals_one_batch(spark, draws, cuts):
    """Random events, arriving out of time order, split into random micro-batches."""
    records = _records(spark, draws)
    parsed = events.parse_topic_records(records)
    batch_of = F.element_at(F.array(*[F.lit(c) for c in cuts]), (F.col("kafka_offset") % len(cuts) + 1).cast("int"))
    tables = ["daily_behavior", "daily_goods", "daily_revenue", "daily_visits"]
    job = DailyTablesJob(spark, tempfile.mkdtemp(prefix="cartflow-fold-"), tables)
    for b in sorted(set(cuts)):
        job(records.where(batch_of == b), b)
    stored = {name: spark.createDataFrame([], daily_table_schema(name)) for name in tables}
    per_minute = daily.daily_totals(windows.assign_windows(parsed), tables, ["window_start"])
    key = ["table_name", "event_date", "dim"]
    whole = {"running": daily.daily_totals(parsed, tables), "latest": windows.latest_window_values(per_minute, key, ["value"])}
    for mode, expected in whole.items():
        folded = {(r.table_name, r.event_date, r.dim): r.value for r in job.result(stored, mode).collect()}
        assert folded == {(r.table_name, r.event_date, r.dim): float(r.value) for r in expected.collect()}
