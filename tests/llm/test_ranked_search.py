"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cartflow.llm import ranked_search

# Made-up words for the tests; some share letters, some are no ASCII.
WORDS = "red Red blue green sky sea é-lan straße 7up x9 the THE a of and on it tree house stone".split()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    """Every document scored for every item, in plain integers."""
    counts = [(key, Counter(plain_terms(text))) for key, text in docs if key is not None]
    held = Counter(t for _, c in counts for t in c)
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scored = []
        for key, c in counts:
            m = 75 + (25 * c.total() * n_docs) // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in plain_terms(text) if t in c
            )
            if score > 0:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, items, k=5):
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, number int")
    found = ranked_search.rank_documents(table, "doc_id", "text", asked, "item_id", "text", k)
    return sorted((tuple(r) for r in found.collect()), key=str)


def invented(draw, n, longest):
    return [(k, draw.choice([" ", ", ", "\n"]).join(draw.choices(WORDS, k=draw.randint(0, longest)))) for k in range(n)]


def test_ranking_equals_plain_scoring(spark, monkeypatch):
    draw = random.Random(3)
    monkeypatch.setattr(ranked_search, "QUERIES", 7)
    docs = invented(draw, 300, 30) + [(900, None), (901, ""), (902, "..."), (None, "red sky"), (903, "stone " * 30000)]
    docs += [(1000 + k, "the red house on it") for k in range(40)] + [(5, "sky"), (5, "sky")]
    items = invented(draw, 18, 12) + [(50, None), (51, "nothing here known"), (None, "red sky"), (52, "straße É 7up")]
    assert ranked(spark, docs, items) == plain_ranking(docs, items, 5)
    assert ranked(spark, docs[:3], items, 20) == plain_ranking(docs[:3], items, 20)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "red")]) == [] and ranked(spark, [(1, "red")], []) == []


def test_treap_bounds_hold_over_several_blocks(spark, monkeypatch):
    draw = random.Random(4)
    monkeypatch.setattr(ranked_search, "RANGES", 2)
    docs, items = invented(draw, 400, 8), invented(draw, 10, 5)
    assert ranked(spark, docs, items, 3) == plain_ranking(docs, items, 3)
