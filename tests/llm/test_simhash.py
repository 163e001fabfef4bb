"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash

from cartflow.llm import simhash
from cartflow.llm.components import component_roots


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_follows_its_definition():
    for text in ["", " \t\n", "One", "one TWO", "a b c", "Été ÉTÉ x y\x0bz\x0cw", "a b " * 500, "🙂 x\x1cy z w"]:
        assert simhash.text_fingerprint(text) == plain_fingerprint(text)


def test_masks_drop_any_few_bits():
    masks = simhash.covering_masks(0, 3)
    assert len(masks) == 15
    assert all(
        any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in itertools.combinations(range(64), 3)
    )
    finer = simhash.covering_masks(masks[0], 2)
    free = [i for i in range(64) if not masks[0] >> i & 1]
    assert all(any(m & (1 << a | 1 << b) == 0 for m in finer) for a, b in itertools.combinations(free, 2))


@pytest.mark.parametrize("limit", [4096, 8])
def test_links_join_what_all_pairs_join(spark, limit):
    draw = random.Random(3)
    values = {0, 2**64 - 1, 7}
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(25):  # a walk with steps of up to five bits
            values.add(at)
            at ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
    signed = [simhash._signed(v) for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "value long")
    links = [(r.a, r.b) for r in simhash.close_links(rows, 3, limit).collect()]
    expected = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3]
    assert components(links, signed) == components(expected, signed)
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {v: roots.get(v, v) for v in signed} == components(expected, signed)


def test_long_chains_end_in_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(400, 401), (5, 5), (None, 1)], "a long, b long")
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 301)}, 401: 400}


def test_groups_and_odd_rows(spark):
    base = "w%d " * 200 % tuple(range(200))
    rows = [
        (3, base, 1),
        (2, base.upper(), 1),
        (9, None, 1),
        (8, "", 1),
        (7, base, 1),
        (7, base, 1),
        (None, base, 1),
        (5, "other words here", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    out = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs, "doc_id", "text").collect()}
    assert out == {(3, 2), (2, 2), (7, 2), (None, 2), (9, 8), (8, 8), (5, 5)}
    kept = simhash.keep_one_of_each(docs, "doc_id", "text")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 8]
    assert simhash.near_duplicate_groups(docs.limit(0), "doc_id", "text").collect() == []
