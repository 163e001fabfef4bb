"""The printed product ranking: each minute's purchased products as text lines, once the minute has closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators import events, windows
from cartflow.streaming.closing import ClosingWindows
from cartflow.streaming.tables import Table


def feed_line(window_end: Column, goods_id: Column, units: Column) -> Column:
    """``<window end in epoch ms>:<goods_id>:<units with one decimal>``, such as '...:718204:3.0'."""
    return F.concat_ws(
        ":", F.unix_millis(window_end).cast("string"), goods_id, units.cast("decimal(20,1)").cast("string")
    )


def line_printer():
    """A function that prints a partition's ``line`` column on the executor running it.

    It is built as a closure so that it travels to the executors by value and needs nothing of
    this package installed there.
    """

    def print_partition(rows) -> None:
        import sys as worker_sys

        for row in rows:
            worker_sys.stdout.write(row.line + "\n")
        worker_sys.stdout.flush()

    return print_partition


def _counted(records: DataFrame) -> DataFrame:
    return windows.window_goods_counts(events.parse_topic_records(records)).withColumnRenamed("units", "value")


class RankingFeedJob(ClosingWindows):
    """Print each minute's purchased products as ranked lines; ``k`` cuts each minute's list.

    Purchases that come in after their minute was printed are printed as corrections: a '+' and a line with
    the units to add. The stored lines are exact; the printed copy may miss lines of a batch in which the job was stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        k: int | None = None,
        echo: bool = True,
        delay: dt.timedelta = dt.timedelta(minutes=10),
    ):
        self.k, self.echo = k, echo
        lines = Table("window_start timestamp, goods_id string, rank int, line string")
        super().__init__(spark, root, "goods_id string", "bigint", _counted, delay, {"lines": lines})

    def _line(self, units: str) -> Column:
        end = F.col("window_start") + F.expr(f"INTERVAL {windows.WINDOW}")
        return feed_line(end, F.col("goods_id"), F.col(units)).alias("line")

    def _ranked(self, counts: DataFrame) -> DataFrame:
        ranked = windows.rank_goods_in_window(counts.withColumnRenamed("value", "units"), self.k)
        return ranked.select("window_start", "goods_id", "rank", self._line("units"))

    def give_out(self, closing: DataFrame) -> dict[str, DataFrame]:
        return {"lines": self._ranked(closing)}

    def given_out(self, written: dict[str, DataFrame]) -> None:
        if self.echo:
            late = written["corrections"].select("window_start", F.lit(0).alias("rank"), self._line("value"))
            late = late.withColumn("line", F.concat(F.lit("+"), "line"))
            lines = written["lines"].select("window_start", "rank", "line").unionByName(late)
            lines.repartition("window_start").sortWithinPartitions("window_start", "rank").foreachPartition(line_printer())

    def lines(self) -> DataFrame:
        """All lines printed at the close of their minutes."""
        return self.tables.read("lines")

    def ranking(self) -> DataFrame:
        """The lines as they would be had all purchases come in time: minutes with corrections are ranked anew."""
        late = self.corrections()
        corrected = late.select("window_start").distinct()
        again = self.closed().join(corrected, "window_start", "left_semi").unionByName(late)
        kept = self.lines().join(corrected, "window_start", "left_anti")
        return kept.unionByName(self._ranked(self._summed(again)))
