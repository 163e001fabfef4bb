"""Languages of invented texts: held-out accuracy, odd rows, and products against bound vectors."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cartflow.llm import language

SYLLABLES = {
    "xa": "the ing er and of th".split(), "xb": "ção ão nh os de que".split(), "xc": "ый ство ать при не".split()
}


def invented(draw: random.Random, lang: str, words: int = 30) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words)).capitalize()


def test_products_equal_cosines_of_bound_vectors():
    counts = {"p": np.zeros(64**3), "q": np.zeros(64**3)}
    letters = language.Profiles("abc", [], np.empty((0, 0)))
    for name, text in (("p", "abc abba"), ("q", "cab cc")):
        np.add.at(counts[name], letters.triples([text])[0], 1)
    profiles = language.build("abc", counts, size=512)
    vectors = language.letter_vectors("abc", 512)
    bind = lambda a, b, c: np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c]
    for number, name in enumerate("pq"):
        profile = sum(np.sqrt(n) * bind(k // 4096, k // 64 % 64, k % 64) for k, n in enumerate(counts[name]) if n)
        expected = bind(2, 3, 4) @ profile / np.linalg.norm(profile)
        assert abs(profiles.products[2 * 4096 + 3 * 64 + 4, number] - expected) < 1e-2


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(1)
    truth = [draw.choice("xa xb xc".split()) for _ in range(400)]
    docs = spark.createDataFrame(
        [(k, invented(draw, t), "?") for k, t in enumerate(truth)], "doc_id long, text string, lang string"
    )
    labels = spark.createDataFrame(
        [(k, t) for k, t in enumerate(truth) if k % 2] + [(None, "xa"), (1, None)], "doc_id long, lang string"
    )
    profiles = language.train(docs, labels, "doc_id", "text", "lang")
    odd = docs.union(
        spark.createDataFrame(
            [(-1, None, ""), (-2, "", ""), (-3, "12 !?\n", ""), (-4, "of  THE　and 日本" * 9000, ""), (-5, " x", "")],
            docs.schema,
        ),
    )
    out = {r.doc_id: r.r for r in odd.select("doc_id", language.predict(F.col("text"), profiles).alias("r")).collect()}
    assert sum(out[k].lang != truth[k] for k in range(0, 400, 2)) <= 1
    assert all((out[k].lang, out[k].score) == ("und", 0.0) for k in (-1, -2, -3))
    assert out[-4].lang == "xa" and out[-5].lang in SYLLABLES and all(0 <= r.score <= 1 for r in out.values())


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    profiles = language.train(
        docs, docs.select("doc_id", F.lit(None).cast("string").alias("lang")), "doc_id", "text", "lang"
    )
    assert docs.select(language.predict(F.col("text"), profiles).alias("r")).first().r.lang == "und"


def test_languages_in_rare_letters(spark):
    # Two made-up languages share letters that are rarer than the alphabet's 62, but not the order of these letters.
    draw = random.Random(3)
    frequent = "abcdefghijklmnopqrstuvwxyzабвгдежзийклмнопрстуфхцчшщъыьэюяαβγδεζηθικλ"
    syllables = {"ya": ["ნიმ", "ლას", "Თეკ"], "yb": ["მინ", "სალ", "კეთ"]}

    def text(lang):
        if lang == "z":
            return " ".join("".join(draw.choices(frequent, k=6)) for _ in range(150))
        return " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(8))

    truth = [draw.choice(["ya", "yb", "z"]) for _ in range(150)]
    docs = spark.createDataFrame([(k, text(t), t) for k, t in enumerate(truth)], "doc_id long, text string, lang string")
    profiles = language.train(docs, docs.filter("doc_id % 2 = 0").select("doc_id", "lang"), "doc_id", "text", "lang")
    assert not set(profiles.letters) & set("ნიმლასთეკ")
    out = docs.select("doc_id", language.predict(F.col("text"), profiles).alias("r")).collect()
    assert [truth[r.doc_id] for r in out] == [r.r.lang for r in out]


def test_rare_triples_are_bound_as_frequent_ones():
    frequent, rare = language.Profiles("abc", [], np.empty((0, 0))), language.Profiles("", [], np.empty((0, 0)))
    vectors = language.letter_vectors("abc", 512)
    codes, others = frequent.triples(["Abc cab"])[0], rare.triples(["aBc cab"])[0]
    assert (codes < language.RARE).all() and (others >= language.RARE).all()
    expected = np.roll(vectors, 2, axis=1)[codes // 4096] * np.roll(vectors, 1, axis=1)[codes // 64 % 64] * vectors[codes % 64]
    assert (language.bind(others, 512) == expected).all()
