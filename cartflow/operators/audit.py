"""Checks and insights across tables: late purchases, stored against recomputed totals, funnels, repeats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.numbers import percent
from cartflow.operators import daily, events
from cartflow.operators.serving import long_form
from cartflow.operators.windows import assign_windows

#: Offsets of a topic partition that one task looks through in order.
OFFSETS = 100_000


def late_purchases(records: DataFrame, allowance: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Purchases that arrived after their minute had ended, by their topic partition's own clock.

    The clock before a record is the greatest record time at smaller offsets. It is carried over blocks
    of offsets, so that no task has to read a whole partition.
    """
    blocked = records.withColumn("block", F.floor(F.col("kafka_offset") / OFFSETS))
    within = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = Window.partitionBy("kafka_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("kafka_partition", "block").agg(F.max("kafka_ts").alias("last"))
    blocks = blocks.select("kafka_partition", "block", F.max("last").over(before).alias("earlier"))
    timed = blocked.withColumn("clock", F.max("kafka_ts").over(within)).join(blocks, ["kafka_partition", "block"])
    clocks = timed.select("kafka_partition", "kafka_offset", F.greatest("clock", "earlier").alias("clock"))

    parsed = events.parse_topic_records(records)
    purchases = assign_windows(parsed.where(events.is_containing_purchase(F.col("behavior"))))
    seconds = F.floor((F.unix_micros("clock") - F.unix_micros("window_end")) / 1_000_000)
    late = purchases.join(clocks, ["kafka_partition", "kafka_offset"]).where(
        F.col("clock") >= F.col("window_end") + F.lit(allowance)
    )
    return late.select("kafka_partition", "kafka_offset", "window_start", "goods_id", seconds.alias("late_seconds"))


def reconcile(stored: Mapping[str, DataFrame], parsed: DataFrame) -> DataFrame:
    """Each stored daily value beside the total recomputed from events, with their difference and a status."""
    key = ["table_name", "event_date", "dim"]
    none = F.lit(None).cast("double")
    given = long_form(stored).select(
        *key, F.col("value").alias("stored"), none.alias("recomputed"), F.lit(1).alias("given")
    )
    new = daily.daily_totals(parsed).select(
        *key, none.alias("stored"), F.col("value").cast("double").alias("recomputed"), F.lit(0).alias("given")
    )
    sides = given.unionByName(new).groupBy(*key).agg(
        F.sum("stored").alias("stored"),
        F.max("recomputed").alias("recomputed"),
        F.max("given").alias("in_table"),
        F.min("given").alias("not_in_topic"),
    )
    difference = F.round(F.col("stored") - F.col("recomputed"), 2)
    status = (
        F.when(F.col("not_in_topic") == 1, "only_stored")
        .when(F.col("in_table") == 0, "only_topic")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return sides.select(*key, "stored", "recomputed", difference.alias("difference"), status.alias("status"))


def goods_funnel(parsed: DataFrame) -> DataFrame:
    """Per product the shoppers (phones) who viewed it, then put it in the cart, then bought it."""
    steps = parsed.where((F.col("phone") != "") & F.col("goods_id").isNotNull())
    one = Window.partitionBy("goods_id", "phone")
    after = lambda behavior, start=None: F.min(
        F.when(
            (F.col("behavior") == behavior) & (F.lit(True) if start is None else F.col("arrival_ts") >= F.col(start)),
            F.col("arrival_ts"),
        )
    ).over(one)
    timed = steps.withColumn("viewed", after("pv")).withColumn(
        "carted", after("cart", "viewed")
    ).withColumn("bought", after("buy", "carted"))
    shoppers = timed.groupBy("goods_id", "phone").agg(
        *[F.max(c).isNotNull().alias(c) for c in ("viewed", "carted", "bought")]
    )
    counts = shoppers.groupBy("goods_id").agg(
        F.count_if("viewed").alias("viewers"), F.count_if("carted").alias("carters"), F.count_if("bought").alias("buyers")
    )
    rate = lambda part: percent(F.col(part), F.col("viewers"), 2)
    return counts.select("*", rate("carters").alias("cart_rate"), rate("buyers").alias("buy_rate"))


def store_conversion(daily_store_visits: DataFrame, daily_store_revenue: DataFrame) -> DataFrame:
    """Per store its visits, orders (rows of the revenue table), revenue and orders per hundred visits."""
    visits = daily_store_visits.select(
        "store_id", "visits", F.lit(0).alias("orders"), F.lit(None).cast("double").alias("revenue")
    )
    orders = daily_store_revenue.select(
        "store_id", F.lit(None).cast("double").alias("visits"), F.lit(1).alias("orders"), "revenue"
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sums = visits.unionByName(orders).groupBy("store_id").agg(
        total("visits").cast("long").alias("visits"), F.sum("orders").alias("orders"), F.round(
            total("revenue"), 2
        ).cast("double").alias("revenue")
    )
    return sums.withColumn("conversion_rate", percent(F.col("orders"), F.greatest("visits", F.lit(0)), 2))
