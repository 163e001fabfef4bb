"""Prepare a document corpus for training a language model, in five stages.

Each stage takes the documents that the one before it kept, and its decisions take effect: junk goes,
one of each group of near duplicates stays, documents with benchmark passages go, secrets are masked,
and at last every document gets its token ids. Stages are joined by stored tables, so lost executors cost
at most the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import blob_ledger, decontaminate, quality, queries, simhash, tokens
from cartflow.llm.tables import free_name, read_texts, store


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model takes for good text."""
    model = queries.quality_model(spark, docs, sf_dir)
    score = free_name(docs, "score")
    return docs.withColumn(score, quality.score(F.col("text"), model)).filter(F.col(score) >= 0.3).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each chain of near duplicates: the one with the least doc_id."""
    return simhash.keep_one_of_each(docs, "doc_id", "text", shingle=3, radius=3)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which no ten consecutive words of a benchmark item occur."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, "doc_id", "text", items, "item_id", "text", size=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each secret in its place."""
    found, _ = blob_ledger.find_secrets(docs, "text")
    return blob_ledger.mask_secrets(found, "text").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return docs.select(
        *[c for c in docs.columns if c != "token_ids"], tokens.encode(F.col("text"), definition).alias("token_ids")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_test_passages),
    ("secret scan", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with their token ids."""
    docs = read_texts(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
