"""Test passages in texts against a plain search."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cartflow.llm.decontaminate import drop_contaminated, find_test_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def spoken(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = spoken(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = spoken(text), set(), set()
        for k in {len(x) for x in windows}:
            for i in range(len(w) - k + 1):
                if tuple(w[i : i + k]) in windows:
                    hit |= {*range(i, i + k)}
                    found |= windows[tuple(w[i : i + k])]
        out.append((doc, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None)), bool(hit)))
    return sorted(out, key=str)


def test_equals_a_plain_search(spark):
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choices(["The", "of", "été", "ÉTÉ", "Ünd", "x9", "rare", "thing", "b"], k=n))
    items = [(k, some(draw.randint(8, 20))) for k in range(15)] + [
        (15, "Short one, here!"), (16, ""), (17, None), (18, "..."), (None, some(12))
    ]
    items += [(19, items[0][1]), (20, "zzz " * 14), (21, "Solo")]
    docs = []
    for k in range(60):
        planted = draw.choice([t for _, t in items if t])
        docs.append(
            (
                k,
                f"--{some(draw.randint(0, 60))}.{
                    planted.swapcase() if k % 2 else planted
                }; {some(9)}!" if k % 3 else some(40),
            ),
        )
    docs += [
        (100, None),
        (101, ""),
        (102, "?!"),
        (103, "short ONE here short one here"),
        (103, "solo"),
        (None, items[3][1]),
        (None, "none"),
        (104, "zzz " * 300),
    ]
    docs += [docs[1]] * 3
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, phrase string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    out = find_test_passages(rows, "doc_id", "text", tests, "item_id", "text")
    found = sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in out.collect()), key=str)
    expected = plain(docs, items)
    assert found == expected
    kept = drop_contaminated(rows.withColumnRenamed("phrase", "mark"), "doc_id", "text", tests, "item_id", "text")
    assert kept.columns == ["doc_id", "text", "mark"]
    assert sorted((str(r.doc_id) for r in kept.collect())) == sorted(str(d) for d, *_, hit in expected if not hit)


def test_near_matches_and_empty_tables(spark):
    rows = spark.createDataFrame(
        [(1, "a the quick brown small fox jumps b"), (2, "the fox brown"), (3, "quick brown fox jumps the")],
        "doc_id long, text string",
    )
    tests = spark.createDataFrame([(7, "quick brown fox jumps")], "item_id long, text string")
    hit = lambda slop: {
        r.doc_id for r in find_test_passages(
            rows, "doc_id", "text", tests, "item_id", "text", slop=slop
        ).collect() if r.contaminated
    }
    assert hit(0) == {3} and hit(1) == {1, 3}
    out = find_test_passages(rows, "doc_id", "text", tests.limit(0), "item_id", "text")
    assert out.filter(F.col("n_hit") > 0).count() == 0 and out.count() == 3
    assert find_test_passages(rows.limit(0), "doc_id", "text", tests, "item_id", "text").count() == 0
