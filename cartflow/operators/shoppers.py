"""What shoppers do over time and buy together. A shopper is a distinct, non-empty phone number.

A few shoppers make a large part of all events, so events are first summed up per shopper and stretch of
time, or per shopper and product. No task then gets all events of one shopper.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.numbers import percent
from cartflow.operators.events import is_containing_purchase
from cartflow.operators.ranking import global_row_number
from cartflow.session import shared_dir

#: Products up to which a shopper's purchases are always paired one by one.
FEW_PRODUCTS = 100

#: Purchases in a block of products; a task compares two blocks.
BLOCK_ROWS = 250_000

#: Numbers of common buyers that a task holds at a time.
COUNTS_AT_ONCE = 4_000_000


def _known(events: DataFrame) -> DataFrame:
    return events.where(F.col("phone") != "")


def sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each shopper's visits: events of which no two neighbours are more than ``gap`` apart.

    Columns: phone, session_start, session_end, length_seconds, events, purchases. Events within a
    stretch as long as the gap always belong together, so only the sums of stretches are put in order.
    """
    length = gap // dt.timedelta(microseconds=1)
    moment = F.unix_micros("arrival_ts")
    stretches = _known(events).groupBy("phone", (moment - F.pmod(moment, F.lit(length))).alias("stretch")).agg(
        F.min("arrival_ts").alias("first"),
        F.max("arrival_ts").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_containing_purchase(F.col("behavior"))).alias("purchases"),
    )
    in_order = Window.partitionBy("phone").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = stretches.withColumn("opens", F.coalesce(pause > length, F.lit(False)).cast("int"))
    visits = opened.withColumn("visit", F.sum("opens").over(in_order)).groupBy("phone", "visit").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    seconds = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000)
    return visits.select(
        "phone", "session_start", "session_end", seconds.alias("length_seconds"), "events", "purchases"
    )


def retention(events: DataFrame) -> DataFrame:
    """How many shoppers come back: (cohort_week, weeks_later, shoppers, share).

    A cohort are the shoppers whose first event lies in one week, from Monday on; share is the percentage
    of them seen in a later week.
    """
    weeks = _known(events).select("phone", F.to_date(F.date_trunc("week", "arrival_ts")).alias("week")).distinct()
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("phone")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = joined.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("shoppers"))
    everyone = F.max("shoppers").over(Window.partitionBy("cohort_week"))  # all are there in their first week
    return counts.select("*", percent(F.col("shoppers"), everyone, 2).alias("share"))


def customers(events: DataFrame) -> DataFrame:
    """One row per shopper: details from the latest event, number of purchases, spending and last purchase."""
    details = ("username", "age", "sex", "email")
    bought = is_containing_purchase(F.col("behavior"))
    found = _known(events).groupBy("phone").agg(
        F.max(F.struct("arrival_ts", "line", *details)).alias("latest"),
        F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("price"))), F.lit(0)).cast("decimal(28,2)").alias("spend"),
        F.max(F.when(bought, F.col("arrival_ts"))).alias("last_purchase"),
    )
    return found.select(
        "phone",
        *[F.col(f"latest.{c}").alias(c) for c in details],
        F.col("latest.arrival_ts").alias("last_seen"),
        "purchases",
        "spend",
        "last_purchase",
    )


def baskets(events: DataFrame) -> DataFrame:
    """Per shopper and product the latest cart event and purchase: (phone, goods_id, cart, bought_at).

    Either may be null. Cart events of the same moment are told apart by the greatest line.
    """
    cart = F.when(
        F.col("behavior") == "cart",
        F.struct(F.col("arrival_ts").alias("carted_at"), "line", "email", "store_id", "price"),
    )
    bought = F.when(is_containing_purchase(F.col("behavior")), F.col("arrival_ts"))
    moves = _known(events).select("phone", "goods_id", cart.alias("cart"), bought.alias("bought_at"))
    return latest_baskets(moves.where("cart IS NOT NULL OR bought_at IS NOT NULL"))


def latest_baskets(rows: DataFrame) -> DataFrame:
    """Baskets of several stretches of time as one."""
    return rows.groupBy("phone", "goods_id").agg(F.max("cart").alias("cart"), F.max("bought_at").alias("bought_at"))


def left_in_cart(found: DataFrame, until: Column) -> DataFrame:
    """Products put in the cart by ``until`` and not bought since: (phone, goods_id, carted_at, email, store_id, price)."""
    carted = F.col("cart.carted_at")
    waiting = (carted <= until) & F.coalesce(F.col("bought_at") < carted, F.lit(True))
    details = [F.col(f"cart.{c}").alias(c) for c in ("carted_at", "email", "store_id", "price")]
    return found.where(waiting).select("phone", "goods_id", *details)


def _fifth(buyers: DataFrame, value: Column) -> Column:
    """In which fifth of all buyers a value lies, 1 for the lowest; equal values lie in the same one.

    Four values bound the fifths. They are looked up in the sorted rows, which stay spread over tasks.
    """
    ranked = global_row_number(buyers.select(value.alias("value")), [F.col("value")])
    total = ranked.count()
    places = [-(-part * total // 5) for part in range(1, 5)]
    at = {r["rank"]: r["value"] for r in ranked.where(F.col("rank").isin(places)).collect()}
    fifth = F.lit(1)
    for place in places if total else []:
        fifth = fifth + (value > F.lit(at[place])).cast("int")
    return fifth


def segments(table: DataFrame) -> DataFrame:
    """``table`` of :func:`customers` with scores from 1 to 5 for how recently, how often and for how much they bought.

    Shoppers without a purchase have null scores. The table is read several times, so it should be a stored one.
    """
    buyers = table.where("purchases > 0")
    measures = {
        "recency": F.unix_micros("last_purchase"), "frequency": F.col("purchases"), "monetary": F.col("spend")
    }
    scores = [F.when(F.col("purchases") > 0, _fifth(buyers, c)).alias(name) for name, c in measures.items()]
    return table.select("*", *scores)


def bought_together(purchases: DataFrame, k: int = 10, few: int | None = None) -> DataFrame:
    """For each product the ``k`` others that most of its buyers bought too: (goods_id, rank, other_goods_id, shoppers, share).

    ``share`` is the percentage of the product's buyers. Products are dealt out to blocks of bounded size, and
    each task compares one block with another and keeps the ``k`` best of each product, so pairs of products are
    never stored. Shoppers of more than ``few`` products, by default a twentieth of all, are counted by a matrix
    product and the others pair by pair. The result doesn't depend on ``few``.
    """
    shared_dir(purchases.sparkSession)
    products = F.count(F.lit(1)).over(Window.partitionBy("phone"))
    bought = _known(purchases).where("goods_id IS NOT NULL").select("phone", "goods_id").distinct().withColumn(
        "products", products
    ).checkpoint()
    everyone = bought.groupBy("goods_id").agg(F.count(F.lit(1)).alias("buyers"))
    goods = global_row_number(everyone, [F.col("goods_id")], "goods").checkpoint()
    n_goods = goods.count()
    few = max(FEW_PRODUCTS, n_goods // 20) if few is None else few

    several = bought.where("products > 1")  # no others link two products
    buyers = several.select("phone").distinct().withColumn("buyer", F.monotonically_increasing_id()).checkpoint()
    sold = several.join(buyers, "phone").join(goods, "goods_id").select(
        "goods", "buyer", (F.col("products") > few).alias("busy")
    ).checkpoint()
    blocks = max(1, min(-(-sold.count() // BLOCK_ROWS), n_goods))
    block = F.col("goods") % blocks
    dealt = sold.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("facing"))
    side = lambda own, task: dealt.select(task.alias("task"), F.lit(own).alias("own"), *sold.columns)
    sides = side(True, block * blocks + F.col("facing")).unionByName(side(False, F.col("facing") * blocks + block))
    at_once = COUNTS_AT_ONCE
    best = sides.repartitionById(blocks * blocks, "task").drop("task").mapInPandas(
        lambda batches: _most_common_buyers(batches, k, at_once), "goods int, other int, shoppers long"
    )
    order = Window.partitionBy("goods").orderBy(F.desc("shoppers"), "other")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    other_goods = goods.select(F.col("goods").alias("other"), F.col("goods_id").alias("other_goods_id"))
    named = top.join(goods, "goods").join(other_goods, "other")
    return named.select(
        "goods_id", "rank", "other_goods_id", "shoppers", percent(F.col("shoppers"), F.col("buyers"), 2).alias("share")
    )


def _most_common_buyers(batches: Iterator[pd.DataFrame], k: int, at_once: int) -> Iterator[pd.DataFrame]:
    """For each of the ``own`` products the ``k`` among the others with most common buyers, smaller numbers first.

    Counts are made for some products at a time, so that about ``at_once`` are held.
    """
    parts = list(batches)
    if not parts:
        return
    rows = pd.concat(parts)
    own = rows[rows["own"]].sort_values("goods")
    others = rows[~rows["own"]].sort_values("buyer")
    if own.empty or others.empty:
        return
    goods, row = np.unique(own["goods"], return_inverse=True)
    other_goods, column = np.unique(others["goods"], return_inverse=True)
    width, k = len(other_goods), min(k, len(other_goods))

    busy, busy_others = own["busy"].to_numpy(), others["busy"].to_numpy()
    names = np.unique(others["buyer"][busy_others])
    bought = np.zeros((len(names), width), np.float32)
    bought[np.searchsorted(names, others["buyer"][busy_others]), column[busy_others]] = 1
    busy &= np.isin(own["buyer"], names)
    busy_row, busy_name = row[busy], np.searchsorted(names, own["buyer"][busy])

    usual, column = others["buyer"].to_numpy()[~busy_others], column[~busy_others]
    first = np.searchsorted(usual, own["buyer"], "left")
    pairs = np.searchsorted(usual, own["buyer"], "right") - first

    # Each product needs one count for every other one, and one place for every pair.
    needed = np.cumsum(np.bincount(row, pairs, len(goods)) + width) // at_once
    bounds = [0, *(np.flatnonzero(np.diff(needed)) + 1), len(goods)]
    for start, end in pairwise(bounds):
        part = slice(*np.searchsorted(row, [start, end]))
        n = pairs[part]
        places = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cells = np.repeat((row[part] - start) * width, n) + column[places]
        common = np.bincount(cells, minlength=(end - start) * width).reshape(-1, width)
        if len(names):
            mine = slice(*np.searchsorted(busy_row, [start, end]))
            buys = np.zeros((end - start, len(names)), np.float32)
            buys[busy_row[mine] - start, busy_name[mine]] = 1
            common += (buys @ bought).astype(np.int64)
        common[goods[start:end, None] == other_goods] = 0
        # One number holds count and place, so that equal counts keep their order.
        keys = np.partition(common * width + np.arange(width)[::-1], width - k)[:, width - k:]
        at, _ = np.nonzero(keys >= width)
        keys = keys[keys >= width]
        yield pd.DataFrame({
            "goods": goods[start + at], "other": other_goods[width - 1 - keys % width], "shoppers": keys // width
        })
