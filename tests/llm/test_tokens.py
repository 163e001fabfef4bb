"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartflow.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve é ü ß ción ñ".split()
ODD = [
    "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n\n  b", "x  y", "I'll  we've 's don't 'S", "tab\tand\x0bvt",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "日本語のテキスト", "🙂🙃 👩‍👩‍👧", "é ª² ½ ٣",
    "a" * 3000, "ab" * 999 + " " + "-" * 777, "\x1c \x1d\x85 x", " " * 50 + "y", "1234567 12,345.678", "end \n", "\r\n\r\n x", "  　z",
]


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def invented(draw: random.Random) -> str:
    word = lambda: "".join(draw.choices(SYLLABLES, k=draw.randint(1, 6)))
    return "".join(
        word() + draw.choice([" ", " ", " ", ", ", ".\n", "  ", "'s ", "!! ", " %", "\n\n"]) for _ in range(60)
    )


def test_ids_equal_those_of_the_library(definition):
    draw, theirs, ours = random.Random(1), Tokenizer.from_file(PATH), tokens.ByteBpe(definition)
    texts = ODD + [invented(draw) for _ in range(400)]
    texts += [
        "".join(
            chr(draw.choice([draw.randint(1, 0x2FF), draw.randint(0x2000, 0x33FF), 32, 97])) for _ in range(80)
        ) for _ in range(300)
    ]
    for text, ids, encoded in zip(
        texts, ours.encode(texts), theirs.encode_batch(texts, add_special_tokens=False), strict=True
    ):
        assert ids.tolist() == encoded.ids, text
        assert ours.decode(ids) == theirs.decode(encoded.ids, skip_special_tokens=False) == text


def test_pair_check_agrees_with_merging(definition):
    ours, draw = tokens.ByteBpe(definition), random.Random(2)
    import numpy as np

    a, b = (np.array([draw.randrange(256, 50256) for _ in range(20000)]) for _ in range(2))
    joined = [ours.bytes_of[x] + ours.bytes_of[y] for x, y in zip(a, b, strict=True)]
    single = lambda tokens: np.array([len(ids) == 1 for ids in ours.merged([ours.bytes_of[k] for k in tokens])])
    expected = [ids == [x, y] for ids, x, y in zip(ours.merged(joined), a, b, strict=True)]
    both = single(a) & single(b)
    assert (ours.compatible(a, b)[both] == np.array(expected)[both]).all() and both.mean() > 0.9


def test_long_words_merge_like_short_ones(definition):
    ours, draw = tokens.ByteBpe(definition), random.Random(3)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 14))).encode() for _ in range(500)]
    words = [w for w in words if len(w) <= 48]
    assert ours.merged(words) == [ours._merged_long(w) for w in words]


def test_forgetting_changes_nothing(definition, monkeypatch):
    texts = [invented(random.Random(k)) for k in range(40)]
    ours = tokens.ByteBpe(definition)
    expected = [x.tolist() for x in ours.encode(texts)]
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    assert [x.tolist() for t in texts for x in ours.encode([t])] == expected


def test_columns(spark, definition):
    texts = [(1, None), (2, ""), (3, "Hello world"), (3, "Hello world"), (None, "x" * 50000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn(
        "ids", tokens.encode(F.col("text"), definition)
    )
    out = rows.withColumn("back", tokens.decode(F.col("ids"), definition)).collect()
    assert [(r.doc_id, r.text or "") for r in out] == [(r.doc_id, r.back) for r in out]
    assert out[2].ids == [15496, 995] and out[0].ids == []
    both = rows.select("ids", tokens.round_trip(F.col("text"), definition).alias("t"), "text").collect()
    assert [(r.ids, r.text or "") for r in both] == [(r.t.ids, r.t.decoded) for r in both]
