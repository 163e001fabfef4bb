"""The corpus pipeline over the test tables, and over tables with odd and missing rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_whole_documents(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, root), "stage")
        kept.append((docs.columns, docs.count()))
    assert [columns for columns, _ in kept] == [COLUMNS] * 4 + [[*COLUMNS, "token_ids"]]
    counts = [n for _, n in kept]
    assert counts == sorted(counts, reverse=True) and counts[2] == counts[4] > 0
    assert docs.filter(F.col("token_ids").isNull()).count() == 0


def test_run_over_an_empty_table(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
