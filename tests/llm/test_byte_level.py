"""Token ids against the tiktoken library, exact round trips, and characters that tokens tear apart."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from cartflow.llm import byte_level

ODD = [
    "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n\n  b", "I'll  we've 's don't 'S", "tab\tand\x0bvt",
    "<|endoftext|>", "a <|endoftext|> b", "日本語のテキスト", "🙂🙃 👩‍👩‍👧", "é ª² ½ ٣", "a" * 3000, "ab" * 999 + " " + "-" * 777,
    "\x1c \x1d\x85 x", " " * 50 + "y", "1234567 12,345.678", "end \n", "\r\n\r\n x", "  　z", "x 　 y", "  z", "\x00 \x00",
]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


@pytest.fixture(scope="module")
def theirs(ranks):
    table = {base64.b64decode(t): int(k) for t, k in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=byte_level.WORDS, mergeable_ranks=table, special_tokens={})


def invented(draw: random.Random) -> list[str]:
    """Made-up texts: words of syllables, any characters, and repeated units, which can merge in several ways."""
    word = lambda: "".join(draw.choices("th er on ción é ü ß 的 是 ка но 12 7 - .. '".split(), k=draw.randint(1, 7)))
    texts = ["".join(word() + draw.choice([" ", " ", ", ", "  ", "\n", "'s "]) for _ in range(40)) for _ in range(200)]
    texts += ["".join(chr(draw.choice([draw.randint(1, 0x2FF), 32, 97, 0x4E00, 0x3000])) for _ in range(60)) for _ in range(200)]
    return texts + [draw.choice(["a", "ab", " ", "=-", "аб", "\n"]) * draw.randint(2, 60) for _ in range(200)]


def test_ids_equal_those_of_ranked_merging(ranks, theirs, monkeypatch):
    texts = ODD + invented(random.Random(5))
    ours = byte_level.ByteLevelTokenizer(ranks)
    monkeypatch.setattr(byte_level, "REMEMBERED", 500)
    for some in range(0, len(texts), 50):
        part = texts[some : some + 50]
        ids, counts = ours.encode(pa.array(part))
        for text, found in zip(part, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
            assert found.tolist() == theirs.encode_ordinary(text), text
            assert ours.decode(found) == text.encode()


def test_spans_cover_torn_characters(ranks, theirs):
    ours = byte_level.ByteLevelTokenizer(ranks)
    text = "x 🙂é 𝄞"
    ids = np.array(theirs.encode_ordinary(text))
    starts, stops = ours.spans(ids)
    raw = [ours.decode(ids[k : k + 1]) for k in range(len(ids))]
    for k, (a, b) in enumerate(zip(starts, stops, strict=True)):
        before = len(b"".join(raw[:k]))
        assert a == max(i for i in range(len(text)) if len(text[:i].encode()) <= before)
        assert b == min(i for i in range(len(text) + 1) if len(text[:i].encode()) >= before + len(raw[k]))
    assert any(r.decode("utf-8", "ignore").encode() != r for r in raw)


def test_columns(spark, ranks, theirs):
    texts = [(1, None), (2, ""), (3, "Hello  wörld 🙂"), (3, "Hello  wörld 🙂"), (None, "x y" * 20000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = rows.select("*", byte_level.encode(F.col("text"), ranks).alias("e"), byte_level.pack(F.col("text"), ranks).alias("p"))
    for r in found.withColumn("back", byte_level.decode(F.col("e.ids"), ranks)).collect():
        ids = theirs.encode_ordinary(r.text or "")
        assert r.e.ids == ids and np.frombuffer(r.p.tokens, "<u4").tolist() == ids
        assert r.back == (r.text or "") == bytes(r.p.decoded).decode()
        assert len(r.e.starts) == len(r.e.stops) == len(ids)
    assert rows.limit(0).select(byte_level.pack(F.col("text"), ranks)).collect() == []
    assert spark.range(1).select(byte_level.decode(F.lit(None).cast("array<int>"), ranks).alias("t")).first().t is None
