"""Toxicity scores on invented texts: exact neighbours, held-out accuracy, odd rows. All insults are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cartflow.llm import toxicity

INSULTS = ["blorpface", "zugnut", "wibbler", "snarkhead"]


def invented(draw: random.Random, toxic: bool) -> str:
    words = [
        "".join(
            draw.choices("ab cd ef gh ij kl mn op qu rs".split(), k=draw.randint(1, 4))
        ) for _ in range(draw.randint(20, 60))
    ]
    for _ in range(draw.randint(2, 5) if toxic else 0):
        words.insert(draw.randrange(len(words)), draw.choice(INSULTS) + draw.choice(["", "s", ","]))
    return " ".join(words)


def test_index_finds_the_exact_neighbours():
    draw = np.random.default_rng(1)
    vectors = []
    for _ in range(700):
        terms = draw.choice(40, draw.integers(0, 5), replace=False)
        weights = draw.integers(1, 4, len(terms)).astype(float)
        vectors.append(dict(zip(terms.tolist(), (weights / max(1e-9, np.linalg.norm(weights))).tolist(), strict=True)))
    index = toxicity.BlockIndex(vectors, 40)
    for skip, query in enumerate(vectors[:150]):
        products = [sum(w * v.get(t, 0.0) for t, w in query.items()) for v in vectors]
        expected = sorted(((-round(p, 12), k) for k, p in enumerate(products) if p > 0 and k != skip))[:10]
        numbers, near = index.nearest(query, 10, skip) if query else ([], [])
        assert [(-round(p, 12), k) for k, p in zip(numbers, near, strict=True)] == expected


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(2)
    truth = [k % 7 == 0 for k in range(900)]
    rows = [(k, invented(draw, t), "x") for k, t in enumerate(truth)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(k, int(t)) for k, t in enumerate(truth) if k % 3] + [(None, 1), (5, None)], "doc_id long, toxic int"
    )
    model = toxicity.train(docs, labels, "doc_id", "text", "toxic")
    assert {"blorp", "zugnu", "wibbl", "snark"} <= {s[:5] for s in model.vocabulary}
    odd = docs.union(
        spark.createDataFrame([(None, None, None), (-1, "", ""), (-2, "a " * 40000 + "zugnut", "")], docs.schema)
    )
    out = {
        r.doc_id: r.found for r in odd.select("doc_id", toxicity.score(F.col("text"), model).alias("found")).collect()
    }
    wrong = sum((out[k].score >= 0.7) != truth[k] for k in range(0, 900, 3))
    assert wrong <= 6
    assert out[-1].score == out[None].score < 0.3 and out[-1].evidence == [] and out[-2].score > 0.7
    assert all(truth[k] for k in out[0].evidence)


def test_share_of_telling_words_counts(spark):
    """A made-up word that is harmless now and then: toxic texts repeat it, more clean ones hold it once."""
    draw = random.Random(3)
    truth = [k % 8 == 0 for k in range(1200)]
    texts = []
    for k, toxic in enumerate(truth):
        words = invented(draw, False).split()
        for _ in range(draw.randint(5, 8) if toxic else k % 8 in (1, 2)):
            words.insert(draw.randrange(len(words)), "grubble")
        texts.append((k, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(truth) if k % 3], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, "doc_id", "text", "toxic")
    wrong = [k for k in range(0, 1200, 3) if (model.score(texts[k][1])[0] >= 0.5) != truth[k]]
    assert len(wrong) <= 4


def test_all_labelled_texts_tell_which_stems_count(spark):
    """A made-up insult of few texts is learnt even if hardly any of them is among the examples."""
    draw = random.Random(4)
    texts = [(k, invented(draw, k % 10 == 0) + " quimbler" * (k % 50 == 1)) for k in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0 or k % 50 == 1)) for k, _ in texts], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, "doc_id", "text", "toxic", limit=150)
    assert "quimb" in model.vocabulary and len(model.keys) <= 150


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, "doc_id", "text", "toxic")
    assert 0 <= docs.select(toxicity.score(F.col("text"), model).alias("r")).first().r.score <= 1
