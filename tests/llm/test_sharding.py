"""Shards against a plain loop, and their slots and growth."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartflow.llm.sharding import assign_shards, jump_shard


def jump(key: int, shards: int) -> int:
    at, following, state = -1, 0, key % 2**64
    while following < shards:
        at = following
        state = (state * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (2**31 / ((state >> 33) + 1)))
    return at


KEYS = [0, 1, 2, 7, 42, 256, 0xDEAD10CC, 2**62 + 5, -1, -(2**63), 2**63 - 1, *range(1000, 1400)]


@pytest.mark.parametrize("shards", [1, 2, 8, 57, 1024])
def test_shard_equals_a_plain_loop(spark, shards):
    rows = spark.createDataFrame([(k,) for k in KEYS], "k long").select("k", jump_shard(F.col("k"), shards).alias("s"))
    assert {r.k: r.s for r in rows.collect()} == {k: jump(k, shards) for k in KEYS}


def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    data = [(k, "x" * (k % 5), 1) for k in range(3000)] + [(None, None, 2)] * 3 + [(5, "same", 3)] * 40
    rows = spark.createDataFrame(data, "k long, slot string, mark int")
    out = assign_shards(rows, "k", 8).collect()
    assert len(out) == len(data)
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 8)
        assert r.shard == jump(r.k or 0, 8) and r.grown_shard == jump(r.k or 0, 9)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(8))
    assert Counter(r.mark for r in out) == {1: 3000, 2: 3, 3: 40}


def test_text_keys_and_empty_tables(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    out = assign_shards(rows, "k", 4)
    assert out.count() == 3 and out.columns == ["k", "shard", "slot", "grown_shard"]
    assert assign_shards(rows.limit(0), "k", 4).collect() == []
