"""Dashboard figures computed from the six daily serving tables.

The headline numbers (visits, revenue, order count, purchases, behaviour totals) all come from one
global aggregation over a long-form union of the tables they need, so a figure that mixes tables
needs no join: every number of one result is read in the same pass over the same table state.
Lists (trend, rankings, top products and stores) are separate aggregations.

Keys are compared exactly, as stored. Measures are DOUBLE in the tables; counts are truncated toward
zero after summing, money is rounded half-up to cents at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.numbers import percent, sum_whole, thousands, whole
from cartflow.operators.ranking import global_row_number, top_k
from cartflow.schema import DAILY_TABLES, KNOWN_BEHAVIORS


def long_form(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union of daily tables as (table_name, event_date, dim, value); dim is null for date tables.

    Tables whose rows stand for several stored ones say so in a column ``entries``, which is kept.
    """
    parts = []
    for name, df in tables.items():
        keys, measure = DAILY_TABLES[name]
        dim = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col("event_date"),
                dim.alias("dim"),
                F.col(measure).cast("double").alias("value"),
                *[c for c in df.columns if c == "entries"],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _in(table: str) -> Column:
    return F.col("table_name") == F.lit(table)


def figures(facts: DataFrame, behaviors: Sequence[str] = KNOWN_BEHAVIORS) -> DataFrame:
    """One row of raw figures from the long-form tables.

    total_visits, revenue_sum (unrounded), store_rows (rows of the store revenue table),
    purchase_events (behaviour counts whose behaviour contains 'buy') and one column ``b<i>`` per
    known behaviour holding that behaviour's truncated total.
    """
    behavior = _in("daily_behavior")
    entries = F.col("entries") if "entries" in facts.columns else F.lit(1)
    aggs = [
        sum_whole(F.when(_in("daily_visits"), F.col("value"))).alias("total_visits"),
        F.coalesce(F.sum(F.when(_in("daily_revenue"), F.col("value"))), F.lit(0.0)).alias("revenue_sum"),
        F.coalesce(F.sum(F.when(_in("daily_store_revenue"), entries)), F.lit(0)).alias("store_rows"),
        sum_whole(F.when(behavior & F.col("dim").contains("buy"), F.col("value"))).alias("purchase_events"),
    ]
    for i, b in enumerate(behaviors, start=1):
        aggs.append(sum_whole(F.when(behavior & (F.col("dim") == F.lit(b)), F.col("value"))).alias(f"b{i}"))
    return facts.agg(*aggs)


def order_count_expr() -> Column:
    """Rows of the store revenue table, never below one, as the dashboard counts orders."""
    return F.greatest(F.col("store_rows"), F.lit(1))


def orders_expr(basis: str) -> Column:
    if basis == "rows":
        return order_count_expr()
    if basis == "events":
        return F.col("purchase_events")
    raise ValueError(f"basis must be 'rows' or 'events', not {basis!r}")


def buy_rate_expr(basis: str = "rows") -> Column:
    """Orders per hundred visits, half-up to 2 decimals; 0 without visits."""
    return percent(orders_expr(basis), F.col("total_visits"), 2)


def avg_order_value_expr() -> Column:
    return F.round(F.col("revenue_sum") / order_count_expr(), 2)


def known_total_expr(behaviors: Sequence[str] = KNOWN_BEHAVIORS) -> Column:
    """Sum of the known behaviours' events, or 1 when that sum is 0."""
    total = sum((F.col(f"b{i}") for i in range(1, len(behaviors) + 1)), F.lit(0))
    return F.when(total == 0, F.lit(1)).otherwise(total)


def _known_rows(fig: DataFrame, value: Column, value_name: str, behaviors: Sequence[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(b).alias("behavior"),
                F.col(f"b{i}").alias("events"),
            )
            for i, b in enumerate(behaviors, start=1)
        ]
    )
    exploded = fig.select(known_total_expr(behaviors).alias("_t"), F.inline(rows))
    return exploded.select("position", "behavior", value.alias(value_name))


def known_behaviors(fig: DataFrame, behaviors: Sequence[str] = KNOWN_BEHAVIORS) -> DataFrame:
    """Exactly one row per known behaviour (position, behavior, events), 0 when absent."""
    return _known_rows(fig, F.col("events"), "events", behaviors)


def behavior_share(fig: DataFrame, behaviors: Sequence[str] = KNOWN_BEHAVIORS) -> DataFrame:
    """Share in percent of each known behaviour among all known behaviour events, 1 decimal."""
    return _known_rows(fig, percent(F.col("events"), F.col("_t"), 1), "share", behaviors)


def conversion_columns(basis: str = "rows", behaviors: Sequence[str] = KNOWN_BEHAVIORS) -> list[Column]:
    t = known_total_expr(behaviors)
    cart = F.col(f"b{behaviors.index('cart') + 1}")
    fav = F.col(f"b{behaviors.index('fav') + 1}")
    return [
        percent(cart, t, 2).alias("cart_rate"),
        percent(fav, t, 2).alias("fav_rate"),
        buy_rate_expr(basis).alias("buy_rate"),
    ]


def overview_columns(basis: str = "rows") -> list[Column]:
    return [
        F.col("total_visits"),
        F.round(F.col("revenue_sum"), 2).alias("total_revenue"),
        buy_rate_expr(basis).alias("buy_rate"),
        avg_order_value_expr().alias("avg_order_value"),
    ]


def behavior_totals(daily_behavior: DataFrame) -> DataFrame:
    """Each stored behaviour (exact text) with its events summed over all dates."""
    return daily_behavior.groupBy("behavior").agg(sum_whole(F.col("events")).alias("events"))


def visits_with_revenue(daily_visits: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Each date of the visit table with its revenue (0 when missing); revenue-only dates dropped.

    Dates are unique in both tables, so a union and one aggregation by date does the left join
    with a single shuffle.
    """
    no_value = F.lit(None).cast("double")
    visits = daily_visits.select(
        "event_date", F.col("visits").alias("_v"), no_value.alias("_r"), F.lit(1).alias("_has_v")
    )
    revenue = daily_revenue.select(
        "event_date", no_value.alias("_v"), F.col("revenue").alias("_r"), F.lit(0).alias("_has_v")
    )
    return (
        visits.unionByName(revenue)
        .groupBy("event_date")
        .agg(F.max("_has_v").alias("_has_v"), F.max("_v").alias("_v"), F.max("_r").alias("_r"))
        .where(F.col("_has_v") == 1)
        .select(
            "event_date",
            whole(F.col("_v")).alias("visits"),
            F.coalesce(F.col("_r"), F.lit(0.0)).alias("revenue"),
        )
    )


def date_label(event_date: Column) -> Column:
    """Chart label: 'MM/DD' from the 2nd and 3rd '-' pieces, or the text itself without a '-'."""
    return F.when(
        event_date.contains("-"),
        F.concat_ws("/", F.split_part(event_date, F.lit("-"), F.lit(2)), F.split_part(event_date, F.lit("-"), F.lit(3))),
    ).otherwise(event_date)


def recent_trend(visits_revenue: DataFrame, n: int = 7) -> DataFrame:
    """The n greatest dates present (text order), numbered 1..n oldest first, with visits and revenue."""
    best = visits_revenue.orderBy(F.desc("event_date")).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy("event_date")).cast("int").alias("position"),
        "event_date",
        date_label(F.col("event_date")).alias("label"),
        "visits",
        F.round(F.col("revenue"), 2).alias("revenue"),
    )


def store_revenue_ranking(daily_store_revenue: DataFrame) -> DataFrame:
    """Every store with its all-time revenue, numbered by unrounded revenue desc, store_id asc."""
    totals = daily_store_revenue.groupBy("store_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("_sum")
    )
    ranked = global_row_number(totals, [F.desc("_sum"), F.asc("store_id")])
    return ranked.select("rank", "store_id", F.round(F.col("_sum"), 2).alias("revenue"))


def top_measure(df: DataFrame, key: str, measure: str, k: int = 10) -> DataFrame:
    """The k keys with the greatest summed measure (truncated), ties by key, numbered 1..k."""
    totals = df.groupBy(key).agg(sum_whole(F.col(measure)).alias(measure))
    return top_k(totals, [F.desc(measure), F.asc(key)], k).select("rank", key, measure)


def top_goods(daily_goods: DataFrame, k: int = 10) -> DataFrame:
    return top_measure(daily_goods, "goods_id", "units", k)


def top_stores(daily_store_visits: DataFrame, k: int = 10) -> DataFrame:
    return top_measure(daily_store_visits, "store_id", "visits", k)


def leaderboard(top: DataFrame, measure: str) -> DataFrame:
    """Displayed list: medal tier '1', '2', '3' or 'other', and the measure with thousands separators."""
    tier = F.when(F.col("rank") <= 3, F.col("rank").cast("string")).otherwise(F.lit("other"))
    return top.withColumn("tier", tier).withColumn("display", thousands(F.col(measure)))


def top_goods_days(daily_goods: DataFrame, k: int = 10) -> DataFrame:
    """The k best stored (date, product) rows by units, nulls last, ties by date then product."""
    order = [F.desc_nulls_last("units"), F.asc("event_date"), F.asc("goods_id")]
    return top_k(daily_goods, order, k).select("rank", "event_date", "goods_id", "units")


def store_days_by_revenue(daily_store_revenue: DataFrame) -> DataFrame:
    """Every stored store-revenue row, numbered by revenue desc (nulls last), date, store."""
    order = [F.desc_nulls_last("revenue"), F.asc("event_date"), F.asc("store_id")]
    return global_row_number(daily_store_revenue, order).select("rank", "event_date", "store_id", "revenue")


def revenue_history(daily_revenue: DataFrame) -> DataFrame:
    """Every stored daily revenue row, newest date (greatest text) first."""
    return global_row_number(daily_revenue, [F.desc("event_date")]).select("rank", "event_date", "revenue")
