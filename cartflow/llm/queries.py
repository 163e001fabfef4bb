"""Jobs over a folder of Parquet tables (``documents``, ``labels``, ``embeddings``, ``benchmark``, ``conversations``).

Each job takes a SparkSession and the folder, applies one operator of this package to a whole
table and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import (
    blob_ledger,
    byte_level,
    chat,
    decontaminate,
    language,
    neighbours,
    quality,
    ranked_search,
    sharding,
    simhash,
    tokens,
    toxicity,
)
from cartflow.llm.tables import read_texts


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_texts(spark, f"{root}/{name}.parquet")


def _crc(column: str):
    """Unsigned CRC-32 of a value's text."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among eight, its place there, and its shard once a ninth is appended.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(rows, "doc_id", 8)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the least doc_id among its chain of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"), "doc_id", "text", shingle=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    documents = _table(spark, root, "documents")
    encoded = documents.select("doc_id", tokens.round_trip(F.col("text"), definition).alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_packed_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of multilingual tokens, with digests of its packed ids and of the bytes they decode to.

    ``torn`` counts the tokens that begin within a character.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, encoding="ascii") as file:
        ranks = file.read()
    packed = _table(spark, root, "documents").select("doc_id", byte_level.pack(F.col("text"), ranks).alias("p"))
    return packed.select(
        "doc_id",
        (F.octet_length("p.tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("p.tokens", 256).alias("ids_sha256"),
        F.sha2("p.decoded", 256).alias("decoded_sha256"),
        "p.torn",
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in ten-word windows of benchmark items, and in how many items'."""
    documents, items = _table(spark, root, "documents"), _table(spark, root, "benchmark")
    found = decontaminate.find_test_passages(documents, "doc_id", "text", items, "item_id", "text", size=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by its words and their rarity."""
    documents, items = _table(spark, root, "documents"), _table(spark, root, "benchmark")
    found = ranked_search.rank_documents(documents, "doc_id", "text", items, "item_id", "text", k=20)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets, counted by kind and listed as kind:start:stop, with a digest of the list."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found, _ = blob_ledger.find_secrets(documents, "text")
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being toxic, and the labelled documents that say so.

    A third of the labels (held_out) is never learnt from, so that results can be measured on it.
    """
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.coalesce(_crc("doc_id") % 3 == 1, F.lit(False))
    model = toxicity.train(documents, labels.filter(~held_out), "doc_id", "text", "toxic")
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
        "found.evidence",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learnt from the documents with a known one, but for a held-out quarter."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(_crc("doc_id") % 4 == 2, F.lit(False))
    profiles = language.train(documents, documents.select("doc_id", "lang").filter(~held_out), "doc_id", "text", "lang")
    found = documents.select(
        "doc_id", held_out.alias("held_out"), language.predict(F.col("text"), profiles).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being good text, learnt from the labels but for a held-out fifth."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(_crc("doc_id") % 5 == 0, F.lit(False))
    scored = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        quality.score(F.col("text"), quality_model(spark, documents, root)).alias("score"),
    )
    return scored.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, documents: DataFrame, root: str) -> quality.QualityModel:
    """The quality model of the labels of ``root``, without the fifth that is held out."""
    labels = _table(spark, root, "labels").filter(_crc("doc_id") % 5 != 0)
    return quality.train(documents, labels, "doc_id", "text", "quality")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    found = neighbours.nearest_vectors(
        _table(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20
    )
    return found.select(
        F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), F.col("product").alias("score")
    )


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as chat turns from each speaker's point of view, with the words to learn."""
    return chat.rotate_perspectives(_table(spark, root, "conversations"), "conv_id", "turn", "role", "text")
