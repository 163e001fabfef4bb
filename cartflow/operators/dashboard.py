"""The dashboard document: every section of the page in one nested row.

Each section is computed as ordinary rows (section, pos, key, n, x, y, z), all sections are unioned,
and one global aggregation folds them into the nested document. No join is needed, empty sections
become empty arrays, and every figure is read from the same state of the tables. The store list,
which holds every store, is ordered inside that aggregation by sorting its array, so it needs no
global ranking of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.numbers import percent
from cartflow.operators import serving
from cartflow.schema import KNOWN_BEHAVIORS

_PART_COLUMNS = ("section", "pos", "key", "n", "x", "y", "z")


def _part(df: DataFrame, section: str, pos: Column, key: Column | None = None, n: Column | None = None,
          x: Column | None = None, y: Column | None = None, z: Column | None = None) -> DataFrame:
    def val(c: Column | None, t: str) -> Column:
        return (c if c is not None else F.lit(None)).cast(t)

    return df.select(
        F.lit(section).alias("section"),
        pos.cast("int").alias("pos"),
        val(key, "string").alias("key"),
        val(n, "long").alias("n"),
        val(x, "double").alias("x"),
        val(y, "double").alias("y"),
        val(z, "double").alias("z"),
    )


def _figure_parts(
    fig: DataFrame, behaviors: Sequence[str], basis: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Overview, conversion and behaviour-share rows from the one-row figures, in one pass."""
    ov = serving.overview_columns(basis)
    conv = serving.conversion_columns(basis, behaviors)
    total = serving.known_total_expr(behaviors)
    rows = [
        F.struct(F.lit("overview").alias("section"), F.lit(0).alias("pos"), F.lit(None).cast("string").alias("key"),
                 ov[0].cast("long").alias("n"), ov[1].alias("x"), ov[2].alias("y"), ov[3].alias("z")),
        F.struct(F.lit("conversion").alias("section"), F.lit(0).alias("pos"), F.lit(None).cast("string").alias("key"),
                 F.lit(None).cast("long").alias("n"), conv[0].alias("x"), conv[1].alias("y"), conv[2].alias("z")),
    ]
    for i, b in enumerate(behaviors, start=1):
        rows.append(
            F.struct(F.lit("behavior").alias("section"), F.lit(i).alias("pos"), F.lit((labels or {}).get(b, b)).alias("key"),
                     F.lit(None).cast("long").alias("n"), percent(F.col(f"b{i}"), total, 1).alias("x"),
                     F.lit(None).cast("double").alias("y"), F.lit(None).cast("double").alias("z"))
        )
    return fig.select(F.inline(F.array(*rows))).select(*_PART_COLUMNS)


def _items(section: str, fields: Sequence[str], order: Sequence[str] = ("pos",)) -> Column:
    """The section's rows as an array sorted by ``order`` (the leading struct fields)."""
    names = list(order) + [f for f in fields if f not in order]
    item = F.struct(*[F.col(f) for f in names])
    return F.array_sort(F.collect_list(F.when(F.col("section") == section, item)))


def _first(section: str, field: str) -> Column:
    return F.max(F.when(F.col("section") == section, F.col(field)))


def dashboard_document(
    tables: Mapping[str, DataFrame],
    trend_days: int = 7,
    k: int = 10,
    behaviors: Sequence[str] = KNOWN_BEHAVIORS,
    basis: str = "rows",
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row with sections overview, trend, behavior, storeSale, goodsTop, storeTop, conversion.

    Behaviours are named by their code, or by ``labels`` (code to display name) when given.
    """
    facts = serving.long_form(
        {name: tables[name] for name in ("daily_visits", "daily_revenue", "daily_store_revenue", "daily_behavior")}
    )
    fig = serving.figures(facts, behaviors)
    trend = serving.recent_trend(serving.visits_with_revenue(tables["daily_visits"], tables["daily_revenue"]), trend_days)
    # Every store, ordered inside the document's array by unrounded revenue desc, then store id.
    stores = tables["daily_store_revenue"].groupBy("store_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("_sum")
    )
    goods = serving.top_goods(tables["daily_goods"], k)
    visits = serving.top_stores(tables["daily_store_visits"], k)
    parts = (
        _figure_parts(fig, behaviors, basis, labels)
        .unionByName(_part(trend, "trend", F.col("position"), F.col("event_date"), F.col("visits"), F.col("revenue")))
        .unionByName(
            _part(stores, "storeSale", F.lit(0), F.col("store_id"), x=F.round("_sum", 2), y=-F.col("_sum"))
        )
        .unionByName(_part(goods, "goodsTop", F.col("rank"), F.col("goods_id"), n=F.col("units")))
        .unionByName(_part(visits, "storeTop", F.col("rank"), F.col("store_id"), n=F.col("visits")))
    )
    folded = parts.agg(
        F.struct(
            F.coalesce(_first("overview", "n"), F.lit(0)).alias("totalPv"),
            F.coalesce(_first("overview", "x"), F.lit(0.0)).alias("totalSale"),
            F.coalesce(_first("overview", "y"), F.lit(0.0)).alias("buyRate"),
            F.coalesce(_first("overview", "z"), F.lit(0.0)).alias("avgPrice"),
        ).alias("overview"),
        _items("trend", ("key", "n", "x")).alias("_trend"),
        _items("behavior", ("key", "x")).alias("_behavior"),
        _items("storeSale", ("key", "x"), order=("y", "key")).alias("_stores"),
        _items("goodsTop", ("key", "n")).alias("_goods"),
        _items("storeTop", ("key", "n")).alias("_visits"),
        F.struct(
            F.coalesce(_first("conversion", "x"), F.lit(0.0)).alias("cartRate"),
            F.coalesce(_first("conversion", "y"), F.lit(0.0)).alias("favRate"),
            F.coalesce(_first("conversion", "z"), F.lit(0.0)).alias("buyRate"),
        ).alias("conversion"),
    )
    return folded.select(
        "overview",
        F.struct(
            F.transform("_trend", lambda e: e["key"]).alias("dates"),
            F.transform("_trend", lambda e: e["n"]).alias("pv"),
            F.transform("_trend", lambda e: e["x"]).alias("sale"),
        ).alias("trend"),
        F.transform("_behavior", lambda e: F.struct(e["key"].alias("name"), e["x"].alias("value"))).alias("behavior"),
        F.transform("_stores", lambda e: F.struct(e["key"].alias("storeId"), e["x"].alias("sale"))).alias("storeSale"),
        F.transform("_goods", lambda e: F.struct(e["key"].alias("goodsId"), e["n"].alias("sales"))).alias("goodsTop"),
        F.transform("_visits", lambda e: F.struct(e["key"].alias("storeId"), e["n"].alias("visits"))).alias("storeTop"),
        "conversion",
    )


def write_document(document: DataFrame, path: str) -> str:
    """Write the document as one JSON file for the dashboard to serve, into a new folder."""
    document.coalesce(1).write.json(path)
    return path
