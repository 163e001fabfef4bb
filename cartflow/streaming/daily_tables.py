"""Keep the daily serving tables from the event topic.

One query reads the topic. Each micro-batch is parsed once and adds its sums to the tables' parts, so its
cost follows the batch and not the age of the tables. Parts combine as they gather, and readers fold
the few that are left:

* ``running``: each key holds its total over all windows, what the tables are documented to hold;
* ``latest``: each key holds the value of its latest window, what an upsert per window leaves. The
  store revenue table has no key, so there each window adds a row.

Nothing is dropped for lateness. Rejected records go to a quarantine.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.operators import daily, events, windows
from cartflow.operators.serving import long_form
from cartflow.schema import DAILY_TABLES, MONEY_SUM_TYPE
from cartflow.streaming.tables import BatchTables, Table

KEY = ["table_name", "event_date", "dim"]
MODES = ("latest", "running")
KEYLESS = ("daily_store_revenue",)


def table_of(rows: DataFrame, name: str) -> DataFrame:
    """One serving table with its own column names, from rows (table_name, event_date, dim, value)."""
    keys, measure = DAILY_TABLES[name]
    dim = [F.col("dim").alias(keys[1])] if len(keys) > 1 else []
    return rows.where(F.col("table_name") == name).select(
        "event_date", *dim, F.col("value").cast("double").alias(measure)
    )


def _sums(rows: DataFrame, *more: str) -> DataFrame:
    return rows.groupBy(*KEY, *more).agg(F.sum("value").cast(MONEY_SUM_TYPE).alias("value"))


def _latest(rows: DataFrame) -> DataFrame:
    """Each key's value in its latest window, to which several parts may have contributed."""
    at = F.max("window_start").alias("window_start")
    return _sums(rows, "window_start").groupBy(*KEY).agg(at, F.max_by("value", "window_start").alias("value"))


class DailyTablesJob:
    """A stream that keeps ``tables``; all it writes lies under ``root``, from where it resumes.

    ``modes`` names the readings that it keeps. ``after_batch`` is called with the job and the batch id once a
    batch counts; after a failure it may be called again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Sequence[str] = daily.ALL_TABLES,
        after_batch: Callable[[DailyTablesJob, int], None] | None = None,
        modes: Sequence[str] = MODES,
    ):
        if not set(modes) <= set(MODES):
            raise ValueError(f"modes must be of {MODES}")
        self.root, self.tables, self.after_batch, self.modes = root, tuple(tables), after_batch, tuple(modes)
        keys, value = "table_name string, event_date string, dim string", f"value {MONEY_SUM_TYPE.simpleString()}"
        windowed = f"{keys}, window_start timestamp, {value}"
        kept = {
            "running": Table(f"{keys}, {value}", _sums),
            "latest": Table(windowed, _latest),
            "appended": Table(windowed, lambda rows: _sums(rows, "window_start")),
            "rejected": Table("kafka_partition int, kafka_offset bigint, line string, n_fields int, reason string"),
        }
        self.parts = BatchTables(spark, os.path.join(root, "tables"), kept)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.parts.has(batch_id):
            self._take_in(batch, batch_id)
        if self.after_batch is not None:
            self.after_batch(self, batch_id)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        classified = events.classify_topic_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = {"rejected": events.rejects_of(classified, events.TOPIC_KEY)}
            valid = events.events_of(classified, events.TOPIC_KEY)
            if "running" in self.modes:
                new["running"] = daily.daily_totals(valid, self.tables)
            if "latest" in self.modes:
                sums = daily.daily_totals(windows.assign_windows(valid), self.tables, ["window_start"])
                keyless = F.col("table_name").isin(*KEYLESS)
                if set(self.tables) - set(KEYLESS):
                    new["latest"] = _latest(sums.where(~keyless))
                if set(self.tables) & set(KEYLESS):
                    new["appended"] = sums.where(keyless)
            self.parts.add(batch_id, new)
        finally:
            classified.unpersist()

    def start(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Run the job on a stream of topic records."""
        writer = records.writeStream.foreachBatch(self).option(
            "checkpointLocation", os.path.join(self.root, "checkpoint")
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def quarantine(self) -> DataFrame:
        """The records that gave no event: (kafka_partition, kafka_offset, line, n_fields, reason)."""
        return self.parts.read("rejected")

    def result(self, given: Mapping[str, DataFrame], mode: str = "running") -> DataFrame:
        """The tables as rows (table_name, event_date, dim, value): ``given`` ones with what the stream brought.

        Given rows stay unless the stream has a row of their key.
        """
        if mode not in self.modes:
            raise ValueError(f"mode must be one of {self.modes}")
        if mode == "running":
            new = replaced = _sums(self.parts.read("running"))
        else:
            replaced = _latest(self.parts.read("latest"))
            appended = _sums(self.parts.read("appended"), "window_start")
            new = replaced.select(*KEY, "value").unionByName(appended.select(*KEY, "value"))
        stored = long_form({name: given[name] for name in self.tables})
        keys = replaced.select(*[F.col(k).alias(f"new_{k}") for k in KEY])
        same = F.col("table_name").eqNullSafe(
            F.col("new_table_name")
        ) & F.col("event_date").eqNullSafe(F.col("new_event_date"))
        kept = stored.join(keys, same & F.col("dim").eqNullSafe(F.col("new_dim")), "left_anti")
        return kept.select(*KEY, "value").unionByName(new.select(*KEY, F.col("value").cast("double").alias("value")))
