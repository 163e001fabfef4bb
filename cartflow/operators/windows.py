"""Windowed metrics over typed events, and the two ways of folding windows into daily tables.

Windows are tumbling and keyed by arrival time, which stands for the processing time at which the
streaming jobs see an event. The event date is a grouping key, not the time axis: one window usually
holds several dates. Every function works on a batch or a streaming DataFrame alike.

All aggregations are plain ``groupBy`` with built-in aggregates, so Spark aggregates partially before
the shuffle; a hot product or store is combined map-side and cannot overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.events import event_revenue, is_containing_purchase, is_exact_purchase
from cartflow.operators.ranking import global_row_number
from cartflow.schema import MONEY_SUM_TYPE

WINDOW = "1 minute"


def assign_windows(events: DataFrame, duration: str = WINDOW, time_col: str = "arrival_ts") -> DataFrame:
    """Add window_start and window_end: the tumbling window of ``time_col``.

    Windows align to multiples of the length since the epoch; an event exactly on a boundary starts
    the new window.
    """
    w = F.window(time_col, duration)
    return events.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def stamp_processing_time(events: DataFrame) -> DataFrame:
    """Replace arrival_ts by the time the job processes the rows.

    Windows over it are processing-time windows: every event of a micro-batch falls into the
    window of the moment the batch runs, however old its record time is. The default windows use
    the record time of the topic, which gives the same windows on every replay.
    """
    return events.withColumn("arrival_ts", F.current_timestamp())


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM_TYPE)


def behavior_counts(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Events per (window_start, event_date, behavior); unknown behaviours are keys too."""
    return (
        assign_windows(events, duration)
        .groupBy("window_start", "event_date", "behavior")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def goods_units(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Units per (window_start, event_date, goods_id); one exact purchase is one unit."""
    return (
        assign_windows(events.where(is_exact_purchase(F.col("behavior"))), duration)
        .groupBy("window_start", "event_date", "goods_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def store_revenue(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Exact revenue per (window_start, event_date, store_id) of purchases containing 'buy'."""
    return (
        assign_windows(events.where(is_containing_purchase(F.col("behavior"))), duration)
        .groupBy("window_start", "event_date", "store_id")
        .agg(_money_sum(F.col("price")).alias("revenue"))
    )


def store_visits(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Every event counts as a visit of its store: (window_start, event_date, store_id, visits)."""
    return (
        assign_windows(events, duration)
        .groupBy("window_start", "event_date", "store_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def revenue_and_visits(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Both date measures in one pass: (window_start, event_date, revenue, visits)."""
    return (
        assign_windows(events, duration)
        .groupBy("window_start", "event_date")
        .agg(
            _money_sum(event_revenue(F.col("behavior"), F.col("price"))).alias("revenue"),
            F.count(F.lit(1)).alias("visits"),
        )
    )


def window_goods_counts(events: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Purchases containing 'buy' per (window_start, goods_id), ignoring the event date."""
    return (
        assign_windows(events.where(is_containing_purchase(F.col("behavior"))), duration)
        .groupBy("window_start", "goods_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def rank_goods_in_window(counts: DataFrame, k: int | None = 10) -> DataFrame:
    """Number products within each window by units descending, then goods_id; keep rank <= k.

    The rank filter lets Spark cut each window's candidates before the sort (a group limit), so only k
    rows per window cross it. With ``k=None`` every product is kept. Then all rows are numbered by one
    sort over all tasks, from which each window's first number is taken off, so that a busy minute is
    no single task's work.
    """
    if k is None:
        numbered = global_row_number(counts, [F.col("window_start"), F.desc("units"), F.col("goods_id")], "position")
        first = numbered.groupBy("window_start").agg(F.min("position").alias("first"))
        ranked = numbered.join(first, "window_start").withColumn("rank", F.col("position") - F.col("first") + 1)
    else:
        order = Window.partitionBy("window_start").orderBy(F.desc("units"), F.asc("goods_id"))
        ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("window_start", "goods_id", "units", F.col("rank").cast("int").alias("rank"))


def window_goods_ranking(events: DataFrame, k: int | None = 10, duration: str = WINDOW) -> DataFrame:
    return rank_goods_in_window(window_goods_counts(events, duration), k)


def latest_window_values(windowed: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Each key's measures from the latest window it appears in, with that window_start.

    This is what a replacing upsert of every window's value leaves in a keyed table. A key has one
    row per window, so ``max_by`` over window_start is exact; it is a built-in aggregate with a
    fixed-width buffer, so it runs as a hash aggregate combined partially before the shuffle.
    """
    aggs = [F.max_by(m, "window_start").alias(m) for m in measures]
    return windowed.groupBy(*keys).agg(*aggs, F.max("window_start").alias("window_start"))


def running_totals(windowed: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Totals over all windows per key, what the daily tables are documented to hold."""
    return windowed.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
