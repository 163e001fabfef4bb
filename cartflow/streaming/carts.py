"""A list of shoppers to remind of products they left in the cart, kept from the event topic."""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.operators import events, shoppers
from cartflow.streaming.tables import BatchTables, Table


def _first_arrivals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line", "phone", "goods_id").agg(F.min("arrival_ts").alias("arrival_ts"))


class CartReminders:
    """Products that lay in the cart for ``wait`` without being bought, by the time of the newest event.

    An event counts once, at its first arrival. Spark's state store remembers that of every line, so a batch
    brings only lines that are new, or of which an earlier delivery has turned up. New ones
    are merged into the latest cart event and purchase of their shopper and product. An earlier delivery
    may take the lead away from a line, so the products concerned are worked out again from all their lines. The list
    after a batch therefore depends on the records read, not on how they were cut into batches.
    """

    def __init__(self, spark: SparkSession, root: str, wait: dt.timedelta = dt.timedelta(hours=24)):
        self.root, self.wait = root, wait
        cart = "struct<carted_at: timestamp, line: string, email: string, store_id: string, price: decimal(18,2)>"
        lines = Table("line string, phone string, goods_id string, arrival_ts timestamp", _first_arrivals)
        latest = Table(f"phone string, goods_id string, cart {cart}, bought_at timestamp", shoppers.latest_baskets)
        self.tables = BatchTables(spark, os.path.join(root, "carts"), {"lines": lines, "baskets": latest})

    def arrivals(self, records: DataFrame) -> DataFrame:
        """Every line's first arrival so far: (line, since, first, now).

        ``since`` is the time of the first batch with the line, ``first`` holds the arrival and the time of
        the batch that brought it, and ``now`` is the time of the last batch with the line.
        """
        lines = events.event_lines(records).withColumn("batch_time", F.current_timestamp())
        return lines.groupBy("line").agg(
            F.min("batch_time").alias("since"),
            F.min(F.struct("arrival_ts", "batch_time")).alias("first"),
            F.max("batch_time").alias("now"),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the lines of :meth:`arrivals` that a batch has touched."""
        if self.tables.has(batch_id):
            return
        # After a restart on a host whose clock is behind, batch times can't tell which lines are new.
        unsure = F.unix_micros("now") <= self.tables.note("time", -1)
        moved = (F.col("since") < F.col("now")) | unsure
        changed = batch.where((F.col("first.batch_time") == F.col("now")) | unsure).select(
            "line", F.col("first.arrival_ts").alias("arrival_ts"), moved.alias("moved"), "now"
        )
        lines = events.typed_lines(changed, "moved", "now").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._take_in(batch_id, lines)
        finally:
            lines.unpersist()

    def _take_in(self, batch_id: int, lines: DataFrame) -> None:
        newest, holder = self.tables.note("newest", [None, None])
        found = lines.agg(
            F.max(F.struct(F.unix_micros("arrival_ts").alias("at"), "line")).alias("newest"),
            F.unix_micros(F.max("now")).alias("time"),
            F.count_if("moved").alias("moved"),
            F.count_if(F.col("moved") & F.col("line").eqNullSafe(F.lit(holder))).alias("holder_moved"),
        ).first()
        rows, instead = {"lines": lines}, {}
        every = self.tables.read("lines").unionByName(lines.select("line", "phone", "goods_id", "arrival_ts"))
        if found["holder_moved"]:
            ends = _first_arrivals(every).agg(F.max(F.struct(F.unix_micros("arrival_ts").alias("at"), "line")))
            newest, holder = ends.first()[0]
        elif found["newest"] and (newest is None or found["newest"]["at"] > newest):
            newest, holder = found["newest"]
        if found["moved"]:
            pair = ["phone", "goods_id"]
            again = lines.where("moved").select(*pair).distinct()
            theirs = _first_arrivals(every.join(again, pair, "left_semi")).select("line", "arrival_ts")
            known = self.tables.read("baskets").unionByName(shoppers.baskets(lines)).join(again, pair, "left_anti")
            rebuilt = shoppers.baskets(events.typed_lines(theirs))
            instead["baskets"] = shoppers.latest_baskets(known).unionByName(rebuilt)
        else:
            rows["baskets"] = shoppers.baskets(lines)
        time = max(found["time"] or -1, self.tables.note("time", -1))
        self.tables.add(batch_id, rows, instead, {"newest": [newest, holder], "time": time})

    def start(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = self.arrivals(records).writeStream.outputMode("update").foreachBatch(self).option(
            "checkpointLocation", os.path.join(self.root, "checkpoint")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def reminders(self) -> DataFrame:
        """The list as of the last batch: (phone, goods_id, carted_at, email, store_id, price)."""
        newest = self.tables.note("newest", [None])[0]
        until = None if newest is None else newest - self.wait // dt.timedelta(microseconds=1)
        latest = shoppers.latest_baskets(self.tables.read("baskets"))
        return shoppers.left_in_cart(latest, F.timestamp_micros(F.lit(until).cast("long")))
