"""Read serving tables and raw exports stored as Parquet, or a table in a JDBC database.

A serving table is a Parquet table, or the last version of one that merges have changed: each changed
event date then has a folder of its own, and all other dates are still read from the first table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.sinks.versions import VersionLog

#: Stands for all event dates that are not written yyyy-MM-dd.
ODD_DATES = "odd"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def version_log(spark: SparkSession, root: str, name: str) -> VersionLog:
    return VersionLog(spark, os.path.join(root, f"{name}.versions"))


def date_folder(event_date: Column) -> Column:
    """The date whose folder holds a row."""
    return F.when(event_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), event_date).otherwise(ODD_DATES)


def table_files(spark: SparkSession, root: str, name: str) -> dict:
    """Where the rows of a table are now: {"first": a Parquet table, "dates": {date: the folder that replaces it there}}."""
    number, files = version_log(spark, root, name).latest()
    return files if number else {"first": table_path(root, name), "dates": {}}


def _of_dates(dates: Iterable[str]) -> Column:
    """Whether a row is of one of the dates. Apart from odd ones, Parquet readers can skip other dates' rows."""
    proper = F.col("event_date").isin([d for d in dates if d != ODD_DATES])
    return proper | (date_folder(F.col("event_date")) == ODD_DATES) if ODD_DATES in dates else proper


def read_files(
    spark: SparkSession, files: dict, schema: StructType | None = None, only: list[str] | None = None
) -> DataFrame:
    """The rows of a table in these files, or only those of some dates."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    first, changed = reader.parquet(files["first"]), files["dates"]
    if changed:
        first = first.where(~F.coalesce(_of_dates(changed), F.lit(False)))
    if only is not None:
        first = first.where(_of_dates(only))
    folders = [folder for date, folder in sorted(changed.items()) if only is None or date in only]
    return first.unionByName(reader.parquet(*folders)) if folders else first


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one table; with a schema no inference runs and only the named columns are read."""
    return read_files(spark, table_files(spark, root, name), schema)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a serving table kept in a relational database."""
    return spark.read.jdbc(url, table, properties=properties or {})
