"""Helpers the text operators share: stored intermediate tables, free column names, size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.session import work_dir

#: Rows up to which a side of a join is sent to every executor. Such sides have a few narrow columns.
BROADCAST_ROWS = 200_000


#: Texts that Python gets at a time. Spark's own batches of 10,000 rows take too much memory for long texts.
TEXT_BATCH = 1000


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of long texts; sets the session to hand Python few rows at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_BATCH)
    return spark.read.parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: when executors are lost, later steps read the files again instead of
    computing them anew, and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
