"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no ring table is kept. When a
shard is appended, a row either stays where it is or moves into the new shard, and the share that
moves is the least that keeps the shards even: one in ``shards + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.tables import free_name

# The generator that draws the jumps: key = key * 2862933555777941757 + 1 (mod 2^64).
_MULTIPLIER = "2862933555777941757"
_TWO_64 = "18446744073709551616"
_TWO_33 = "8589934592"
_TWO_31 = 2147483648.0


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a whole-number key; a null key counts as 0.

    Each jump draws the next shard count at which the key would move; the last one below ``shards``
    is its shard. Jumps only go up, so ``shards`` steps always suffice. The products need more than
    64 bits, which decimals of 38 digits hold exactly.
    """
    unsigned = F.coalesce(key.cast("long"), F.lit(0)).cast("decimal(20,0)")
    start = F.struct(
        F.pmod(unsigned + F.lit(_TWO_64).cast("decimal(20,0)"), F.lit(_TWO_64).cast("decimal(20,0)"))
        .cast("decimal(20,0)")
        .alias("state"),
        F.lit(0).cast("double").alias("at"),
        F.lit(0).cast("double").alias("next"),
    )

    def jump(s: Column, _: Column) -> Column:
        product = s["state"] * F.lit(_MULTIPLIER).cast("decimal(19,0)") + 1
        drawn = (product % F.lit(_TWO_64).cast("decimal(20,0)")).cast("decimal(20,0)")
        share = F.lit(_TWO_31) / (F.floor(drawn / F.lit(_TWO_33).cast("decimal(10,0)")).cast("double") + 1)
        moved = F.struct(
            drawn.alias("state"), s["next"].alias("at"), F.floor((s["next"] + 1) * share).cast("double").alias("next")
        )
        return F.when(s["next"] < shards, moved).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int, parts: int | None = None) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard`` (the shard if one more were appended).

    Whole-number keys are used as they are, other keys through their 64-bit hash; null keys share a
    shard. Slots number the rows of a shard from 0 without gaps, in no promised order. To number
    without moving a shard into one task, each shard is numbered in ``parts`` parts (by default the
    session's shuffle partitions), which are then shifted by the rows before them; only the
    ``shards * parts`` counts are sent to all executors. Rows that agree in everything, keys
    included, get different slots. An empty table stays empty. Columns of ``rows`` keep their
    values; one already named like a result column is replaced.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.drop("shard", "slot", "grown_shard")
    part, mark, before = (free_name(kept, n) for n in ("part", "mark", "before"))
    whole = dict(kept.dtypes)[key] in ("tinyint", "smallint", "int", "bigint")
    number = F.col(key) if whole else F.when(F.col(key).isNotNull(), F.xxhash64(key))
    # Rows of one key would all fall into one part, so the part follows from the whole row. So does
    # the order in it: a task that runs again gives every row its old slot.
    whole_row = F.xxhash64(*[c for c, kind in kept.dtypes if not kind.startswith("map")])
    placed = kept.select(
        "*",
        jump_shard(number, shards).alias("shard"),
        jump_shard(number, shards + 1).alias("grown_shard"),
        whole_row.alias(mark),
        F.pmod(whole_row, F.lit(parts)).cast("int").alias(part),
    )
    counts = placed.groupBy("shard", part).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    in_part = F.row_number().over(Window.partitionBy("shard", part).orderBy(mark, key)) - 1
    return (
        placed.withColumn("slot", in_part.cast("long"))
        .join(F.broadcast(offsets), ["shard", part])
        .withColumn("slot", F.col("slot") + F.col(before))
        .select(*kept.columns, "shard", "slot", "grown_shard")
    )
