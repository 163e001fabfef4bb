"""Daily tables from events, and merges of new daily values into stored tables.

Running totals ("documented" tables) are computed straight from the events: a total over all windows
does not depend on the window length, so grouping by (event_date, key) gives the same numbers with
one shuffle fewer than summing per-window rows.

``daily_totals`` builds all six tables from a single scan and a single shuffle: each event expands
into the rows it contributes (behaviour, store visit, date, and product or store revenue when it is
a purchase), and one ``groupBy`` with partial aggregation sums them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.operators.events import event_revenue, is_containing_purchase, is_exact_purchase
from cartflow.schema import MONEY_SUM_TYPE, PRICE_TYPE


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM_TYPE)


def running_daily_behavior(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "behavior").agg(F.count(F.lit(1)).alias("events"))


def running_daily_goods(events: DataFrame) -> DataFrame:
    return (
        events.where(is_exact_purchase(F.col("behavior")))
        .groupBy("event_date", "goods_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def running_daily_store_revenue(events: DataFrame) -> DataFrame:
    return (
        events.where(is_containing_purchase(F.col("behavior")))
        .groupBy("event_date", "store_id")
        .agg(_money_sum(F.col("price")).alias("revenue"))
    )


def running_daily_store_visits(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "store_id").agg(F.count(F.lit(1)).alias("visits"))


def running_daily_revenue_visits(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date").agg(
        _money_sum(event_revenue(F.col("behavior"), F.col("price"))).alias("revenue"),
        F.count(F.lit(1)).alias("visits"),
    )


_DATE_ROW = "_date"


def _contribution(table: str, dim: Column | None, amount: Column | None) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        (dim if dim is not None else F.lit(None).cast("string")).alias("dim"),
        (amount if amount is not None else F.lit(None).cast(PRICE_TYPE)).cast(PRICE_TYPE).alias("amount"),
    )


ALL_TABLES = (
    "daily_behavior",
    "daily_goods",
    "daily_store_revenue",
    "daily_store_visits",
    "daily_revenue",
    "daily_visits",
)


def daily_contributions(
    events: DataFrame, tables: Sequence[str] = ALL_TABLES, extra: Sequence[str] = ()
) -> DataFrame:
    """(table_name, event_date, dim, *extra, n, amount): what each event adds to each daily table.

    n is the event count and amount the money of the row. One date row carries both measures of
    daily_revenue and daily_visits and is split after aggregation. Only rows of ``tables`` are
    produced; ``extra`` columns (such as window_start) are carried along as grouping keys.
    """
    behavior = F.col("behavior")
    wanted = set(tables)
    rows = []
    if "daily_behavior" in wanted:
        rows.append(_contribution("daily_behavior", behavior, None))
    if "daily_store_visits" in wanted:
        rows.append(_contribution("daily_store_visits", F.col("store_id"), None))
    if wanted & {"daily_revenue", "daily_visits"}:
        rows.append(_contribution(_DATE_ROW, None, event_revenue(behavior, F.col("price"))))
    if "daily_goods" in wanted:
        rows.append(F.when(is_exact_purchase(behavior), _contribution("daily_goods", F.col("goods_id"), None)))
    if "daily_store_revenue" in wanted:
        rows.append(
            F.when(
                is_containing_purchase(behavior),
                _contribution("daily_store_revenue", F.col("store_id"), F.col("price")),
            )
        )
    return (
        events.select("event_date", *extra, F.explode(F.array(*rows)).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("_c.table_name", "event_date", "_c.dim", *extra, F.lit(1).cast("long").alias("n"), "_c.amount")
    )


def sum_contributions(contributions: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Sum contributions per key: (table_name, event_date, dim, *extra, n, amount)."""
    return contributions.groupBy("table_name", "event_date", "dim", *extra).agg(
        F.sum("n").alias("n"), F.sum("amount").cast(MONEY_SUM_TYPE).alias("amount")
    )


def finish_totals(sums: DataFrame, tables: Sequence[str] = ALL_TABLES, extra: Sequence[str] = ()) -> DataFrame:
    """Daily tables in long form with exact values: (table_name, event_date, dim, *extra, value).

    value is DECIMAL(28,2): counts as exact whole numbers, revenue as money (0.00 when a group had
    no price). The date row becomes a daily_revenue and a daily_visits row, as requested.
    """
    date_rows = [
        F.struct(F.lit(t).alias("t"), v.cast(MONEY_SUM_TYPE).alias("v"))
        for t, v in (
            ("daily_revenue", F.coalesce("amount", F.lit(0))),
            ("daily_visits", F.col("n")),
        )
        if t in tables
    ]
    measure = F.when(F.col("table_name") == "daily_store_revenue", F.coalesce("amount", F.lit(0))).otherwise(F.col("n"))
    own_row = F.array(F.struct(F.col("table_name").alias("t"), measure.cast(MONEY_SUM_TYPE).alias("v")))
    split = (
        F.when(F.col("table_name") == _DATE_ROW, F.array(*date_rows)).otherwise(own_row)
        if date_rows
        else own_row
    )
    return sums.select("event_date", "dim", *extra, F.explode(split).alias("_s")).select(
        F.col("_s.t").alias("table_name"), "event_date", "dim", *extra, F.col("_s.v").alias("value")
    )


def daily_totals(events: DataFrame, tables: Sequence[str] = ALL_TABLES, extra: Sequence[str] = ()) -> DataFrame:
    """Running daily tables from one scan and one shuffle, in exact long form."""
    return finish_totals(sum_contributions(daily_contributions(events, tables, extra), extra), tables, extra)


def upsert(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the rows of ``stored`` whose key is in ``new`` by the new rows; insert new keys.

    Keys compare exactly. The anti join only needs the keys of ``new``; when the new side is small,
    adaptive execution turns it into a broadcast join at run time, so the stored table is scanned
    once and never shuffled. Applying the same new rows twice gives the same table.
    """
    keep = stored.join(new.select(*keys), list(keys), "left_anti")
    return keep.unionByName(new.select(*stored.columns))


def compact_store_revenue(daily_store_revenue: DataFrame) -> DataFrame:
    """One row per (event_date, store_id) holding the sum of all appended rows; null when all null."""
    return daily_store_revenue.groupBy("event_date", "store_id").agg(F.sum("revenue").alias("revenue"))
