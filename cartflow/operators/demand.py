"""What products should sell: the coming week's demand, and where a store falls behind the chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.events import is_exact_purchase
from cartflow.operators.ranking import global_row_number
from cartflow.session import shared_dir

#: Days after which a day counts half as much in a forecast.
HALF_LIFE = 28.0


def _weekly(first: dt.date, end: dt.date, half_life: float) -> Column:
    """Seven times the mean units per day from ``first`` to the day before ``end``, recent days weighing more."""
    weights = [0.5 ** (back / half_life) for back in range(1, (end - first).days + 1)]
    if not weights:
        return F.lit(0.0)
    back = F.datediff(F.lit(end), "day")
    weighted = F.when(back > 0, F.col("units") * F.pow(F.lit(0.5), back / half_life)).otherwise(0.0)
    return F.sum(weighted) * 7 / sum(weights)


def demand_forecast(events: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Each product's units in the last full week, their forecast from earlier days, and that of the coming week.

    Columns: goods_id, test_units, test_forecast, next_forecast. The latest day of any event is today; it is
    incomplete, so its purchases don't count. Days without a purchase count as zero.
    """
    shared_dir(events.sparkSession)
    goods = F.when(is_exact_purchase(F.col("behavior")), F.col("goods_id"))
    daily = events.groupBy(F.to_date("arrival_ts").alias("day"), goods.alias("goods_id")).agg(
        F.count(F.lit(1)).alias("units")
    ).checkpoint()
    first, today = daily.agg(F.min("day"), F.max("day")).first()
    if today is None:  # no events, so any day will do
        first = today = dt.date(2000, 1, 1)
    test = today - dt.timedelta(days=7)
    return daily.where(F.col("goods_id").isNotNull() & (F.col("day") < F.lit(today))).groupBy("goods_id").agg(
        F.coalesce(F.sum(F.when(F.col("day") >= F.lit(test), F.col("units"))), F.lit(0)).alias("test_units"),
        _weekly(first, test, half_life).alias("test_forecast"),
        _weekly(first, today, half_life).alias("next_forecast"),
    )


def sales_gaps(events: DataFrame, k: int = 10) -> DataFrame:
    """For each store the ``k`` products that sell furthest below what the chain's sales suggest.

    Columns: store_id, rank, goods_id, units, expected. A store is expected to sell each product in
    proportion to its share of all units. Products it never sold are in the same order for every store, by the
    chain's units, so only the first ``k`` of them are looked up: the first places its own products leave free.
    """
    shared_dir(events.sparkSession)
    sold = events.where(is_exact_purchase(F.col("behavior"))).groupBy("store_id", "goods_id").agg(
        F.count(F.lit(1)).alias("units")
    ).checkpoint()
    goods = sold.groupBy("goods_id").agg(F.sum("units").alias("chain"))
    goods = global_row_number(goods, [F.desc("chain"), F.col("goods_id")], "place")
    stores = sold.groupBy("store_id").agg(F.sum("units").alias("store"))
    products, total = goods.agg(F.count(F.lit(1)), F.coalesce(F.sum("chain"), F.lit(0))).first()

    placed = sold.join(goods, "goods_id")
    ends = stores.select("store_id", F.lit(products + 1).cast("int").alias("place"))
    in_order = Window.partitionBy("store_id").orderBy("place")
    taken = placed.select("store_id", "place").unionByName(ends).select(
        "store_id",
        "place",
        F.lag("place", 1, 0).over(in_order).alias("before"),
        (F.row_number().over(in_order) - 1).alias("sold"),
    )
    # Places left free up to ``before`` number before - sold; more are taken until there are k.
    last = F.least(F.col("place") - 1, F.col("sold") + k)
    free = F.when(last > F.col("before"), F.sequence(F.col("before") + 1, last))
    unsold = taken.select("store_id", F.explode(free).alias("place")).join(goods, "place")
    every = placed.unionByName(unsold.withColumn("units", F.lit(0).cast("long"))).join(stores, "store_id")

    exact = lambda name: F.col(name).cast("decimal(19,0)")
    behind = exact("store") * exact("chain") - exact("units") * F.lit(total).cast("decimal(19,0)")
    best = Window.partitionBy("store_id").orderBy(F.desc("behind"), "goods_id")
    ranked = every.withColumn("behind", behind).where("behind > 0").withColumn("rank", F.row_number().over(best))
    expected = F.col("store").cast("double") * F.col("chain") / F.lit(float(total))
    return ranked.where(F.col("rank") <= k).select("store_id", "rank", "goods_id", "units", expected.alias("expected"))
