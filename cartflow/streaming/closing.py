"""Sums of one-minute windows, each given out once, when the stream's clock has passed the window's end."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.operators import windows
from cartflow.streaming.tables import BatchTables, Table


class ClosingWindows:
    """A stream of topic records into closed windows and corrections of them, for sinks that only append.

    ``measure`` sums a batch up to rows (window_start, keys, value). The clock is the latest record time seen
    less ``delay``. When it passes a window's end, the window's sums are closed and no later record
    changes them: what still comes in for it is given out as a correction, to be added. So nothing is lost, and closed
    sums and corrections together are the sums of all records, however the stream was cut, stopped or replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: str,
        value: str,
        measure: Callable[[DataFrame], DataFrame],
        delay: dt.timedelta = dt.timedelta(minutes=10),
        more: dict[str, Table] | None = None,
    ):
        self.root, self.measure, self.delay = root, measure, delay
        self.keys, self.value = ["window_start", *[k.strip().split()[0] for k in keys.split(",")]], value
        sums = Table(f"window_start timestamp, {keys}, value {value}", self._summed)
        closed = Table(sums.schema)  # a window's rows lie in one part
        self.tables = BatchTables(
            spark, os.path.join(root, "windows"), {"open": sums, "closed": closed, "corrections": sums, **(more or {})}
        )

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum("value").cast(self.value).alias("value"))

    def give_out(self, closing: DataFrame) -> dict[str, DataFrame]:
        """Rows for further tables, made from the windows that close now."""
        return {}

    def given_out(self, written: dict[str, DataFrame]) -> None:
        """Called once the rows given out are stored."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.has(batch_id):
            return
        latest = batch.agg(F.unix_micros(F.max("kafka_ts"))).first()[0]
        clock = self.tables.note("clock")
        if latest is not None:
            clock = max(clock or 0, latest - self.delay // dt.timedelta(microseconds=1))
        sums = self.measure(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._move(batch_id, sums, clock)
        finally:
            sums.unpersist()

    def _move(self, batch_id: int | None, sums: DataFrame, clock: int | None) -> None:
        """Add sums to their windows, and close those that end by ``clock``."""
        end = F.unix_micros(F.col("window_start") + F.expr(f"INTERVAL {windows.WINDOW}"))
        before = self.tables.note("clock")
        late = F.lit(False) if before is None else F.coalesce(end <= before, F.lit(False))
        closes = F.lit(False) if clock is None else F.coalesce(end <= clock, F.lit(False))
        live = self._summed(self.tables.read("open").unionByName(sums.where(~late))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            closing = live.where(closes)
            written = self.tables.add(
                batch_id,
                {"closed": closing, "corrections": self._summed(sums.where(late)), **self.give_out(closing)},
                instead={"open": live.where(~closes)},
                notes={"clock": clock},
            )
        finally:
            live.unpersist()
        self.given_out(written)

    def start(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self).option(
            "checkpointLocation", os.path.join(self.root, "checkpoint")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def finish(self) -> None:
        """Close all windows, as when the input has ended. If more comes in for them, it corrects them."""
        waiting = self.tables.read("open")
        last = waiting.agg(F.unix_micros(F.max("window_start") + F.expr(f"INTERVAL {windows.WINDOW}"))).first()[0]
        if last is not None:
            self._move(None, waiting.limit(0), max(last, self.tables.note("clock") or 0))

    def closed(self) -> DataFrame:
        """Each closed window's sums."""
        return self.tables.read("closed")

    def corrections(self) -> DataFrame:
        """What came in for windows after they had closed, to be added to their sums."""
        return self._summed(self.tables.read("corrections"))
