"""Nearest vectors against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from cartflow.llm import neighbours


def exact(rows, k):
    keys, base = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    for key, vector in zip(keys, base, strict=True):
        products = base @ vector
        order = [i for i in np.lexsort((keys, -products)) if keys[i] != key][:k]
        yield int(key), [(int(keys[i]), products[i]) for i in order]


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 900)
    monkeypatch.setattr(neighbours, "QUERIES", 60)
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    out = neighbours.nearest_vectors(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in out:
        found.setdefault(r.query, {})[r.rank] = (r.key, r["product"])
    truth = {q: near for q, near in exact(rows, 20) if q % 20 == 0}
    assert found.keys() == truth.keys() and all(sorted(f) == [*range(1, 21)] for f in found.values())
    hits = [len({k for k, _ in f.values()} & {k for k, _ in truth[q]}) / 20 for q, f in found.items()]
    assert np.mean(hits) >= 0.9
    vectors = dict(rows)
    for q, f in found.items():
        products = [-p for _, p in (f[i] for i in range(1, 21))]
        assert products == sorted(products)
        assert all(
            abs(p - np.dot(np.array(vectors[q], float), np.array(vectors[k], float))) < 1e-12 for k, p in f.values()
        )


def test_odd_rows(spark):
    rows = [(k, [float(k % 3), 1.0, float(k)], 1) for k in range(1, 9)]
    odd = [
        (20, None, 1),
        (21, [0.0, 0.0, 0.0], 1),
        (22, [1.0, None, 0.0], 1),
        (23, [float("nan"), 1.0, 1.0], 1),
        (24, [float("inf"), 1.0, 1.0], 1),
        (None, [1.0, 1.0, 1.0], 1),
    ]
    others = [(30, [1.0, 2.0], 1), (31, [5.0, 5.0], 1), (40, [], 1), (50, [1.0], 1)]
    table = spark.createDataFrame(rows + odd + others + [rows[2]] * 3, "key long, vector array<float>, rank int")
    found = {}
    for r in neighbours.nearest_vectors(table, "key", "vector", F.lit(True), k=5).collect():
        found.setdefault(r.query, []).append((r.rank, r.key, r["product"]))
    assert {q: [x[1:] for x in sorted(f)] for q, f in found.items()} == {
        **dict(exact(rows, 5)), 30: [(31, 15.0)], 31: [(30, 15.0)]
    }
    assert neighbours.nearest_vectors(table.limit(0), "key", "vector", F.lit(True)).collect() == []


def test_copies_of_one_vector_rank_by_key(spark):
    table = spark.createDataFrame([(k, [1.0, 0.5, -2.0]) for k in range(500)], "key long, vector array<double>")
    out = neighbours.nearest_vectors(table, "key", "vector", F.col("key") == 3, k=4).orderBy("rank").collect()
    assert [r.key for r in out] == [0, 1, 2, 4]
