"""Ranking helpers that stay distributed.

``row_number()`` over a window without ``partitionBy`` moves every row to one task. For ranked lists
with no limit the rows are instead range-sorted across partitions, numbered inside each partition,
and shifted by the row count of the partitions before them. Only one row per partition reaches the
broadcast side, so its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.session import shared_dir

# monotonically_increasing_id keeps the record number within a partition in its lower 33 bits.
_RECORD_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n by ``order`` with no shared ranks, without a single-partition window.

    The sorted rows are checkpointed once (to the session's checkpoint directory) so that the
    partition counts and the numbered rows come from the same materialisation, even if executors
    are lost and partitions are recomputed.
    """
    # Rows equal in every sort column would all fall into one range partition; the row id as last
    # sort key spreads such ties, whose order among themselves does not matter.
    shared_dir(df.sparkSession)
    sorted_rows = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order, "_tie")
        .drop("_tie")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_rows.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", "_offset")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _RECORD_BITS)
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """First k rows by ``order``, numbered 1..k.

    ``orderBy().limit(k)`` plans as a distributed top-k (each partition keeps k rows), so only k
    rows per partition are exchanged and the final numbering sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
