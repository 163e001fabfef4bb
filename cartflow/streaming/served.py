"""Serving tables and dashboard figures that follow a stream, each batch at the cost of what it changes."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.operators import dashboard, serving
from cartflow.schema import DAILY_TABLES, MONEY_SUM_TYPE
from cartflow.sinks.merge import change_dates, dates_of, merge_table
from cartflow.sources.tables import read_files, table_files, table_path
from cartflow.streaming.daily_tables import KEY, DailyTablesJob, table_of
from cartflow.streaming.tables import BatchTables, Table

_SERVED = "table_name string, event_date string, dim string, value double, streamed decimal(28,2)"
_BY_DATE = ("daily_visits", "daily_revenue")


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("value").alias("value"), F.sum("entries").alias("entries"))


def _figures(rows: DataFrame, sign: int = 1) -> DataFrame:
    """What the dashboard reads of rows: totals over all dates, but for the two tables of its trend."""
    date = F.when(F.col("table_name").isin(*_BY_DATE), F.col("event_date")).alias("event_date")
    value = (F.col("value").cast("decimal(38,10)") * sign).cast("decimal(38,10)").alias("value")
    return _totals(rows.select("table_name", date, "dim", value, F.lit(sign).cast("long").alias("entries")))


class ServedTables:
    """The six tables as they stand after each batch of ``DailyTablesJob``, to be given to it as ``after_batch``.

    ``given`` are the tables before the first batch. All of them lie in one table under ``root``, of which a batch
    reads and writes the dates it touches. ``document`` reads totals by product, store, behaviour and date
    that each batch has corrected by the difference it made, and no other rows.
    """

    def __init__(self, spark: SparkSession, root: str, given: Mapping[str, DataFrame]):
        self.spark, self.root = spark, root
        self.schema = StructType.fromDDL(_SERVED)
        figures = Table("table_name string, event_date string, dim string, value decimal(38,10), entries bigint", _totals)
        self.totals = BatchTables(spark, os.path.join(root, "figures"), {"figures": figures})
        if not self.totals.parts("figures"):
            rows = serving.long_form(given).withColumn("streamed", F.lit(None).cast(MONEY_SUM_TYPE))
            rows.write.mode("ignore").parquet(table_path(root, "served"))
            self.totals.add(None, {"figures": _figures(self.rows())})

    def rows(self, dates: list[str] | None = None) -> DataFrame:
        """(table_name, event_date, dim, value, streamed), where ``streamed`` is the exact total from the stream."""
        return read_files(self.spark, table_files(self.spark, self.root, "served"), self.schema, dates)

    def __call__(self, job: DailyTablesJob, batch_id: int) -> None:
        new = job.parts.last("running")
        self.dates = dates = dates_of(new)

        def changed(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
            """(rows that give way, rows that take their place)"""
            keys = new.select(*[F.col(k).alias(f"new_{k}") for k in KEY])
            same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in KEY]
            old = stored.join(keys, same[0] & same[1] & same[2], "left_semi")
            sums = new.select(*KEY, "value").unionByName(old.select(*KEY, F.col("streamed").alias("value")))
            sums = sums.groupBy(*KEY).agg(F.sum("value").cast(MONEY_SUM_TYPE).alias("streamed"))
            return old, sums.select(*KEY, F.col("streamed").cast("double").alias("value"), "streamed")

        # The totals come first: should the job stop in between, the rows they were made from are still there.
        if not self.totals.has(batch_id):
            old, rows = changed(self.rows(dates))
            self.totals.add(batch_id, {"figures": _figures(rows).unionByName(_figures(old, -1))})

        def replaced(stored: DataFrame) -> DataFrame:
            old, rows = changed(stored)
            gone = old.select(*[F.col(k).alias(f"old_{k}") for k in KEY]).distinct()
            same = [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in KEY]
            return stored.join(gone, same[0] & same[1] & same[2], "left_anti").unionByName(rows)

        change_dates(self.spark, self.root, "served", self.schema, dates, replaced, batch=batch_id)

    def write_tables(self, root: str, source: str) -> None:
        """Merge what the last batch changed into the six serving tables under ``root``, which begin as those of ``source``."""
        rows = self.rows(self.dates)
        for name in DAILY_TABLES:
            merge_table(self.spark, root, name, table_of(rows, name), source)

    def document(self) -> DataFrame:
        """The dashboard document of the tables as they stand."""
        totals = _totals(self.totals.read("figures")).where("entries > 0")

        def collapsed(name: str) -> DataFrame:
            keys, measure = DAILY_TABLES[name]
            dim = [F.col("dim").alias(keys[1])] if len(keys) > 1 else []
            value = F.col("value").cast("double").alias(measure)
            return totals.where(F.col("table_name") == name).select("event_date", *dim, value, "entries")

        return dashboard.dashboard_document({name: collapsed(name) for name in DAILY_TABLES})
