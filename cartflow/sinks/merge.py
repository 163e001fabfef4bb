"""Merge new values into serving tables, writing only the event dates that change."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.operators.daily import upsert
from cartflow.schema import DAILY_TABLES, daily_table_schema
from cartflow.sources.tables import date_folder, read_files, table_files, version_log


def change_dates(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    dates: list[str],
    change: Callable[[DataFrame], DataFrame],
    source: str | None = None,
    batch: int | None = None,
) -> DataFrame:
    """Put ``change`` of the stored rows of some dates in their place, and return the table.

    The new rows are written beside the old ones, all other dates stay where they are, and a new version of
    the table names the files. Readers see the change as a whole or not at all. ``source`` is the warehouse folder
    that holds the table when it is not yet under ``root``; that one is left as it is. A ``batch`` of a
    stream changes the table once, however often it runs.
    """
    log = version_log(spark, root, name)
    number, files = log.latest()
    if batch is not None and batch <= files.get("batch", -1):
        return read_files(spark, files, schema)
    files = files or table_files(spark, source or root, name)
    files = {"first": files["first"], "dates": dict(files["dates"]), "batch": files.get("batch", -1) if batch is None else batch}
    if dates:
        folder = os.path.join(root, f"{name}.dates", uuid.uuid4().hex)
        # A busy date is split over several tasks and files.
        placed = change(read_files(spark, files, schema, dates)).withColumn("folder", date_folder(F.col("event_date")))
        placed.hint("rebalance", F.col("folder")).write.partitionBy("folder").parquet(folder)
        files["dates"].update({date: os.path.join(folder, f"folder={date}") for date in dates})
    log.add(number + 1, files)
    return read_files(spark, files, schema)


def dates_of(rows: DataFrame) -> list[str]:
    """The dates whose folders hold these rows."""
    return sorted(r[0] for r in rows.select(date_folder(F.col("event_date"))).distinct().collect())


def merge_table(spark: SparkSession, root: str, name: str, new: DataFrame, source: str | None = None) -> DataFrame:
    """Replace rows of serving table ``name`` whose key is in ``new``, insert the others, and return the table.

    Only the dates of ``new``, which is read twice, are written. The same merge again changes nothing.
    """
    schema = daily_table_schema(name)
    new = new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return change_dates(
        spark, root, name, schema, dates_of(new), lambda stored: upsert(stored, new, DAILY_TABLES[name][0]), source
    )
