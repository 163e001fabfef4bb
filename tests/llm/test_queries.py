"""Whole results of jobs over a folder of tables, digests included, against plain versions."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cartflow.llm import byte_level, queries
from test_ranked_search import plain_ranking

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def documents(spark, odd):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def digest(raw: bytes) -> str:
    return hashlib.sha256(raw).hexdigest()


def test_packed_tokens(spark, odd, documents):
    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        ranks = {base64.b64decode(t): int(k) for t, k in map(str.split, file)}
    plain = tiktoken.Encoding("ranks", pat_str=byte_level.WORDS, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for key, text in documents:
        ids = plain.encode_ordinary(text or "")
        expected.append((key, len(ids), digest(np.array(ids, "<u4").tobytes()), digest((text or "").encode())))
    found = queries.document_packed_tokens(spark, odd).drop("torn").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_tokens(spark, odd, documents):
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = []
    for key, text in documents:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        back = plain.decode(ids, skip_special_tokens=False)
        expected.append((key, len(ids), digest(",".join(map(str, ids)).encode()), digest(back.encode())))
    found = queries.document_tokens(spark, odd).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_sources_of_benchmark_items(spark, odd, documents):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    found = sorted(map(tuple, queries.benchmark_sources(spark, odd).collect()), key=str)
    assert found == plain_ranking(documents, items, 20)
