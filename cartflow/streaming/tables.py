"""Tables that a stream's batches add to, each batch exactly once."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartflow.sinks.versions import VersionLog

#: So many parts of like age become one.
FAN = 8


@dataclass(frozen=True)
class Table:
    """A table's columns, and how rows of several parts combine: by default they just lie side by side."""

    schema: str | StructType
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows


class BatchTables:
    """Tables under ``path``, all of which take in a batch at the same moment.

    Spark runs a batch again if it failed before its end was recorded. What the first run wrote then either
    counts already, and ``has`` says so, or never will. Parts combine as they gather, ever
    larger ones, so that a reader opens few of them however many batches there were. Combined parts stay
    on disk for readers that still use them; those that no version names can be removed when no job runs.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, Table]):
        self.spark, self.path, self.tables = spark, path, dict(tables)
        self.log = VersionLog(spark, os.path.join(path, "versions"))

    def has(self, batch_id: int) -> bool:
        return batch_id <= self.log.latest()[1].get("batch", -1)

    def note(self, name: str, default=None):
        """A value that the last batch left for the next."""
        return self.log.latest()[1].get("notes", {}).get(name, default)

    def parts(self, name: str) -> list[str]:
        """The folders that make up a table now."""
        return [folder for _, folder in self.log.latest()[1].get("tables", {}).get(name, [])]

    def read(self, name: str) -> DataFrame:
        """All rows of a table. Those of different parts aren't combined yet."""
        return self._read(name, self.parts(name))

    def last(self, name: str) -> DataFrame:
        """The rows that the last batch added to a table."""
        folder = self.log.latest()[1].get("last", {}).get(name)
        return self._read(name, [folder] if folder else [])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.tables[name].schema)
        return self.spark.read.schema(self.tables[name].schema).parquet(*[os.path.join(self.path, f) for f in folders])

    def write(self, name: str, rows: DataFrame) -> str:
        """Write rows for a table; they count once a batch names their folder."""
        folder = f"{name}/{uuid.uuid4().hex}"
        columns = self._read(name, []).columns
        rows.select(*columns).write.parquet(os.path.join(self.path, folder))
        return folder

    def add(
        self,
        batch_id: int | None,
        rows: Mapping[str, DataFrame],
        instead: Mapping[str, DataFrame] | None = None,
        notes: dict | None = None,
    ) -> dict[str, DataFrame]:
        """Take in a batch: ``rows`` join their tables, those ``instead`` replace all that was there.

        Returns the rows as written. ``notes`` are left for the next batch. Without a batch id the change
        belongs to the last batch.
        """
        number, state = self.log.latest()
        tables, written, own = {name: list(parts) for name, parts in state.get("tables", {}).items()}, {}, {}
        for name, new in (instead or {}).items():
            tables[name] = [[0, self.write(name, new)]]
            written[name] = self._read(name, [tables[name][0][1]])
        for name, new in rows.items():
            parts = tables.setdefault(name, [])
            own[name] = self.write(name, new)
            parts.append([0, own[name]])
            written[name] = self._read(name, [own[name]])
            while len(parts) >= FAN and parts[-FAN][0] == parts[-1][0]:
                combined = self.tables[name].combine(self._read(name, [folder for _, folder in parts[-FAN:]]))
                parts[-FAN:] = [[parts[-1][0] + 1, self.write(name, combined)]]
        document = {
            "batch": state.get("batch", -1) if batch_id is None else batch_id,
            "tables": tables,
            "last": own,
            "notes": {**state.get("notes", {}), **(notes or {})},
        }
        self.log.add(number + 1, document)
        return written
