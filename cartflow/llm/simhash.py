"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits. To find all pairs that differ in at most ``radius`` bits, each bit gets a
non-zero vector of ``radius + 1`` binary digits, and each such vector also names a mask: it keeps the
bits whose vectors have an odd scalar product with it. Whatever ``radius`` bits differ, some mask
drops all of them (so many linear equations in one more unknown have a non-zero solution), and the
pair agrees on the rest. So no pair is missed (Pagh, CoveringLSH, 2016), where random masks only make
a miss unlikely. Each mask keeps about half of the bits, which chance pairs rarely share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.components import component_roots
from cartflow.llm.tables import free_name, small_side, store

#: Fingerprints that one task compares with each other. Larger groups are split by finer masks first.
GROUP_LIMIT = 4096


def text_fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of one text over word shingles, unsigned; 0 without words."""
    # Of bytes, lower() changes A-Z alone and split() cuts at ASCII white space alone.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-size] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long with the same bits; null texts count as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t or "", shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return hashed(text)


def covering_masks(kept: int, radius: int) -> list[int]:
    """Masks that keep ``kept`` and about half of the other bits, so that any ``radius`` other bits are dropped by one."""
    free = [i for i in range(64) if not kept >> i & 1]
    vectors = range(1, 2 ** (radius + 1))
    return sorted(
        {
            kept | sum(1 << bit for k, bit in enumerate(free) if (vectors[k % len(vectors)] & v).bit_count() % 2)
            for v in vectors
        }
    )


def close_links(fingerprints: DataFrame, radius: int = 3, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) whose chains join the same values as all pairs of ``fingerprints`` within ``radius`` bits.

    ``fingerprints`` has distinct values in a column ``value``. Values that agree under a mask form a
    group; a group above ``limit`` is hashed again by masks over its other bits, until it fits. In a
    group every pair is compared, but only links that join something new are returned.
    """
    spark = fingerprints.sparkSession
    kept = [0]  # masks whose groups are being split
    groups, found = None, []
    while True:
        masks = {k: covering_masks(k, radius) for k in kept}
        if groups is None:
            rows = fingerprints.select("value", _each(masks[0]).alias("kept"))
        else:
            finer = spark.createDataFrame(
                [(_signed(k), [*map(_signed, m)]) for k, m in masks.items()], "kept long, masks array<long>"
            )
            crowded_rows = _in_groups(
                fingerprints.select("value", _each(kept).alias("kept"))
            ).join(small_side(groups), ["kept", "part"], "left_semi")
            # Two coarse groups may share a finer one.
            rows = crowded_rows.join(F.broadcast(finer), "kept").select(
                "value", F.explode("masks").alias("kept")
            ).distinct()
        rows = _in_groups(rows)
        crowded = store(
            rows.groupBy("kept", "part").count().filter(F.col("count") > limit).select("kept", "part"), "crowded"
        )
        none_crowded = crowded.isEmpty()
        fitting = rows if none_crowded else rows.join(small_side(crowded), ["kept", "part"], "left_anti")
        found.append(_group_links(fitting, radius))
        if none_crowded:
            break
        groups, kept = crowded, [m for finer in masks.values() for m in finer]
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _each(masks: list[int]) -> Column:
    return F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))


def _in_groups(rows: DataFrame) -> DataFrame:
    """Rows (value, kept) with the bits by which a mask groups them."""
    return rows.withColumn("part", F.col("value").bitwiseAND(F.col("kept")))


def _group_links(rows: DataFrame, radius: int) -> DataFrame:
    """Compare the values within each (kept, part) group; groups have bounded sizes."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            both = np.concatenate([rest, batch[["kept", "part", "value"]].to_numpy(np.int64)])
            last = np.flatnonzero((both[:, :2] != both[-1, :2]).any(axis=1)) if len(both) else []
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            yield _links_in_runs(both[:cut], radius)
            rest = both[cut:]
        yield _links_in_runs(rest, radius)

    # Sorting brings each group together; a partition is read in batches, never as a whole.
    grouped = rows.repartition("kept", "part").sortWithinPartitions("kept", "part", "value")
    return grouped.select("kept", "part", "value").mapInPandas(linked, "a long, b long")


def _links_in_runs(rows: np.ndarray, radius: int) -> pd.DataFrame:
    """Links between the values of equal (kept, part), given in order; at most one for each value."""
    value, near = rows[:, 2].view(np.uint64) if len(rows) else np.empty(0, np.uint64), np.arange(len(rows))
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    run = np.cumsum(first)
    left = np.arange(len(rows))
    for gap in range(1, len(rows)):
        left = left[left + gap < len(rows)]
        left = left[run[left] == run[left + gap]]  # a run shorter than the gap takes no further part
        if not len(left):
            break
        fresh = left[near[left] != near[left + gap]]
        close = fresh[np.bitwise_count(value[fresh] ^ value[fresh + gap]) <= radius]
        if len(close):
            _unite(near, close, close + gap)
    moved = np.flatnonzero(near != np.arange(len(rows)))
    return pd.DataFrame({"a": value[moved].view(np.int64), "b": value[near[moved]].view(np.int64)})


def _unite(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] for every i; near holds the least member of each one's set."""
    while len(a):
        low, high = np.minimum(near[a], near[b]), np.maximum(near[a], near[b])
        np.minimum.at(near, high, low)
        while (near[near] != near).any():
            near[:] = near[near]
        apart = near[a] != near[b]
        a, b = a[apart], b[apart]


def near_duplicate_groups(docs: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    Rows belong together if a chain of fingerprints, each within ``radius`` bits of the next, joins
    them; ``component_id`` is the least key of the component. Equal fingerprints are merged before
    any comparison, so copies cost nothing however many they are. Texts without words have
    fingerprint 0 and are linked like any other. Null keys count only if a component has no other.
    ``fingerprint`` is a long with the 64 bits. Repeated rows stay; other columns are not read.
    """
    hashed = store(
        docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("value")), "fingerprints"
    )
    distinct = store(hashed.groupBy("value").agg(F.min("key").alias("least")), "values")
    roots = component_roots(close_links(distinct.select("value"), radius))
    rooted = distinct.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "least", F.coalesce("root", "value").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("value", "component_id")
    return hashed.join(named, "value").select(
        F.col("key").alias(key), F.col("value").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the least key stays, with all its columns.

    Rows that repeat the least key as well are all kept, as no rule tells them apart; rows with a null
    key stay only where their whole component has none.
    """
    groups = near_duplicate_groups(docs, key, text, shingle, radius)
    name = free_name(docs, "component")
    first = groups.filter(
        F.col(key).eqNullSafe(F.col("component_id"))
    ).select(F.col("component_id").alias(name)).distinct()
    return docs.join(first, F.col(key).eqNullSafe(F.col(name)), "left_semi")
