"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. Three letters in a row are bound into one
vector: the product of the first rotated twice, the second rotated once, and the third. A text is the
sum of its triples, and so is the profile of a language. The language whose profile has the greatest
cosine with the text wins. The cosine is linear in the text's triples, so the products of all triples
with all profiles are computed once, and a text only adds up those of its triples. This table covers the
most frequent letters; triples with other letters are bound and compared as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.labelled import labelled_sample
from cartflow.llm.tables import store

#: Marks of the triples: 0 between words, 1 for letters that are no part of the alphabet.
MARKS = 64
#: Triples with letters outside the alphabet have codes from here on, made of their characters.
RARE = MARKS**3
CHARACTERS = 0x110000
SIZE = 4096
UNKNOWN = "und"


def letter_vectors(letters: str, size: int = SIZE) -> np.ndarray:
    """A random vector for each mark; the same letter always has the same one."""
    return np.array([_vector(c, size) for c in (0, 1, *map(ord, letters))], np.float32)


@lru_cache(8192)
def _vector(character: int, size: int) -> np.ndarray:
    return (np.random.default_rng(character).integers(0, 2, size) * 2 - 1).astype(np.int8)


def bind(codes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The vectors of triples with codes from ``RARE`` on."""
    codes = codes - RARE
    characters, at = np.unique(
        np.concatenate([codes // CHARACTERS**2, codes // CHARACTERS % CHARACTERS, codes % CHARACTERS]), return_inverse=True
    )
    vectors = np.array([_vector(int(c), size) for c in characters], np.float32).reshape(-1, size)
    first, second, third = at.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


@dataclass
class Profiles:
    """The languages' profiles, and their products with every triple of the alphabet."""

    letters: str
    languages: list[str]
    products: np.ndarray  # triple, language
    bundles: np.ndarray | None = None  # language, size

    @cached_property
    def marks(self) -> np.ndarray:
        """The mark of every Unicode character; capitals share those of their small letters."""
        marks = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), np.uint8, 0x110000)
        for number, letter in enumerate(self.letters, 2):
            for form in {letter, letter.upper(), letter.title()}:
                if len(form) == 1:
                    marks[ord(form)] = number
        return marks

    @cached_property
    def small(self) -> np.ndarray:
        """The small letter of every letter, 0 for other characters."""
        small = np.zeros(CHARACTERS, np.int64)
        for c in np.flatnonzero(self.marks):
            form = chr(c).lower()
            small[c] = ord(form) if len(form) == 1 else c
        return small

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("marks", "small")}

    def triples(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The triples of all texts in a row, and how many each text has: one per letter, with both ends marked."""
        joined = "".join(["  " + t for t in texts]) + "  "
        characters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        marks = self.marks[characters].astype(np.int64)
        text = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
        kept = np.flatnonzero((marks[1:-1] > 0) | (marks[:-2] > 0)) + 1  # of marks between words, the first
        kept = np.concatenate(([0], kept[kept < len(text)], [len(marks) - 1]))
        marks, text = marks[kept], text[kept[1:-1]]
        codes = (marks[:-2] * MARKS + marks[1:-1]) * MARKS + marks[2:]
        other = marks == 1
        other = np.flatnonzero(other[:-2] | other[1:-1] | other[2:])
        if len(other):
            first, second, third = (self.small[characters[kept[other + k]]] for k in range(3))
            codes[other] = RARE + (first * CHARACTERS + second) * CHARACTERS + third
        letters = marks[1:-1] > 0
        return codes[letters], np.bincount(text[letters], minlength=len(texts))

    def compare(self, codes: np.ndarray) -> np.ndarray:
        """Each triple's product with each language's profile."""
        rare = np.flatnonzero(codes >= RARE)
        if not len(rare):
            return self.products[codes]
        found = self.products[np.where(codes < RARE, codes, 0)]
        distinct, at = np.unique(codes[rare], return_inverse=True)
        blocks = [bind(distinct[k : k + 250], self.bundles.shape[1]) @ self.bundles.T for k in range(0, len(distinct), 250)]
        found[rare] = np.concatenate(blocks)[at]
        return found

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and its share of all positive products."""
        codes, counts = self.triples(texts)
        sums = np.zeros((len(texts), max(1, len(self.languages))), np.float64)
        some = np.flatnonzero(counts)
        if len(some) and self.languages:
            sums[some] = np.add.reduceat(
                self.compare(codes), (np.cumsum(counts) - counts)[some], axis=0, dtype=np.float64
            )
        best = sums.argmax(axis=1)
        positive = np.maximum(sums, 0)
        share = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-12)
        known = (counts > 0) & bool(self.languages)
        return [
            self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)
        ], np.where(known, share, 0.0)


def build(
    letters: str, counts: dict[str, np.ndarray], size: int = SIZE, rare: dict[str, np.ndarray] | None = None
) -> Profiles:
    """Profiles from each language's counts of the alphabet's triples, and its bundle of all ``rare`` ones."""
    vectors = letter_vectors(letters, size)
    vectors = np.concatenate([vectors, np.zeros((MARKS - len(vectors), size), np.float32)])
    pairs = (np.roll(vectors, 2, axis=1)[:, None] * np.roll(vectors, 1, axis=1)[None]).reshape(-1, size)
    languages, products = sorted(counts), np.zeros((MARKS**3, len(counts)), np.float32)
    bundles = np.zeros((len(counts), size), np.float32)
    for number, language in enumerate(languages):
        # Frequent triples count less than in proportion, or a few would make up the whole profile.
        bundle = (pairs * (np.sqrt(counts[language], dtype=np.float32).reshape(-1, MARKS) @ vectors)).sum(axis=0)
        bundle += (rare or {}).get(language, 0)
        bundle /= max(np.linalg.norm(bundle), 1e-12)
        bundles[number] = bundle
        products[:, number] = (pairs @ (vectors * bundle).T).ravel()
    return Profiles(letters, languages, products, bundles)


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int = 20_000) -> Profiles:
    """Learn from at most ``limit`` labelled texts, drawn evenly. ``labels`` has ``key`` and a language in ``label``.

    The alphabet holds the most frequent letters of the sample. Triples with others are bundled in Spark, as there
    may be many of them.
    """
    sample = labelled_sample(docs, labels, key, text, label, limit)

    def letters_of(batches):
        for batch in batches:
            marks = np.frombuffer("".join(batch["text"]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            found, times = np.unique(marks, return_counts=True)
            rows = [(chr(c), int(n)) for c, n in zip(found, times, strict=True) if chr(c).isalpha()]
            yield pd.DataFrame(rows, columns=["letter", "times"])

    seen = sample.select("text").mapInPandas(
        letters_of, "letter string, times long"
    ).groupBy("letter").agg(F.sum("times").alias("times"))
    letters = "".join(r.letter for r in seen.orderBy(F.desc("times"), "letter").limit(MARKS - 2).collect())
    alphabet = Profiles(letters, [], np.empty((0, 0), np.float32))

    def triples_of(batches):
        for batch in batches:
            for language, part in batch.groupby("label"):
                codes, times = np.unique(alphabet.triples(part["text"].tolist())[0], return_counts=True)
                yield pd.DataFrame({"label": language, "code": codes, "times": times})

    def bundled(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, part in batch.groupby("label"):
                for some in range(0, len(part), 250):
                    rows = part.iloc[some : some + 250]
                    bundle = np.sqrt(rows["times"].to_numpy(np.float32)) @ bind(rows["code"].to_numpy())
                    sums[language] = sums.get(language, 0) + bundle
        yield pd.DataFrame({"label": list(sums), "bundle": list(sums.values())}, dtype=object)

    found = sample.select("label", "text").mapInPandas(triples_of, "label string, code long, times long")
    totals = store(found.groupBy("label", "code").agg(F.sum("times").alias("times")), "triples")
    others = totals.filter(F.col("code") >= RARE).repartition("label").sortWithinPartitions("label", "code")
    rare = {
        r.label: np.array(r.bundle, np.float32) for r in others.mapInPandas(bundled, "label string, bundle array<float>").collect()
    }
    counts = {language: np.zeros(MARKS**3) for language in rare}
    for r in totals.filter(F.col("code") < RARE).collect():
        counts.setdefault(r.label, np.zeros(MARKS**3))[r.code] = r.times
    return build(letters, counts, rare=rare)


def predict(text: Column, profiles: Profiles) -> Column:
    """A struct of a text's language (lang) and its lead over the others (score, 0 to 1).

    Texts without letters, null and empty ones included, are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        texts, languages, scores = texts.fillna("").tolist(), [], [np.empty(0)]
        for some in range(0, len(texts), 200):  # bounds the arrays held at a time
            found, share = profiles.predict(texts[some : some + 200])
            languages += found
            scores.append(share)
        return pd.DataFrame({"lang": pd.Series(languages, dtype=object), "score": np.concatenate(scores)})

    return predicted(text)
