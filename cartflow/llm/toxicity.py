"""Toxicity by the votes of the most similar labelled texts, with these texts as evidence.

Texts are compared by the cosine of TF-IDF vectors over word stems. Stems whose frequency differs
between the labels beyond chance have a dimension each. All other words say nothing about the label
and share one, so that the cosine also compares how much of a text the telling words make up. The
labelled texts lie in an inverted index in blocks; the greatest weight of each stem in a block bounds
what its texts can reach, so a search visits the most promising blocks first and stops when no other
can hold a nearer text. The neighbours are exact.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.labelled import chance, fit_odds, labelled_sample
from cartflow.llm.tables import store

WORD = re.compile(r"[^\W\d_]+")
#: First letters of a word that may tell something: at least and at most so many. Endings vary more than stems.
SHORTEST, LONGEST = 5, 8
#: Labelled texts in a block of the index.
BLOCK = 64
#: Stems that a task counts before it hands them on.
COUNTED = 200_000
#: The term that stands for all words without a telling stem.
OTHERS = 0


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def stems(word: str) -> list[str]:
    """All beginnings of a word that may be terms, shortest first; short words as they are."""
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] or [word]


def family(found: list[str]) -> int:
    """The least hash of a text's runs of three words: most near copies share it, other texts don't."""
    runs = map(" ".join, zip(found, found[1:], found[2:], strict=False))
    return min(
        (zlib.crc32(r.encode("utf-8", "replace")) for r in runs),
        default=zlib.crc32(" ".join(found).encode("utf-8", "replace")),
    )


@dataclass
class BlockIndex:
    """Unit vectors as postings in blocks, searched for the greatest scalar products."""

    vectors: list[dict[int, float]]
    terms: int
    order: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        # Texts with about the same weight of the same leading term share blocks, which keeps the bounds tight.
        lead = [max(v.keys() - {OTHERS}, key=lambda t: (v[t], t), default=OTHERS) for v in self.vectors]
        self.order = np.lexsort(([v.get(t, 0.0) for t, v in zip(lead, self.vectors, strict=True)], lead))
        self.blocks = max(1, -(-len(self.vectors) // BLOCK))
        found = [
            (term, place, weight) for place, k in enumerate(self.order) for term, weight in self.vectors[k].items()
        ]
        term, self.place, self.weight = (
            np.array(x) for x in zip(*sorted(found), strict=True)
        ) if found else (np.empty(0, np.int64),) * 3
        self.first = np.searchsorted(term * self.blocks + self.place // BLOCK, np.arange(self.terms * self.blocks + 1))
        self.greatest = np.zeros((self.terms, self.blocks))
        np.maximum.at(self.greatest, (term, self.place // BLOCK), self.weight)

    def nearest(self, query: dict[int, float], k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest vectors with a positive product, but ``skip``: (numbers, products), ties to smaller numbers."""
        terms, weights = np.array(list(query)), np.array(list(query.values()))
        bounds = weights @ self.greatest[terms]
        numbers, products, least = np.empty(0, np.int64), np.empty(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(numbers) == k and bounds[block] < least - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                a, b = self.first[term * self.blocks + block], self.first[term * self.blocks + block + 1]
                scores[self.place[a:b] % BLOCK] += weight * self.weight[a:b]
            hit = np.flatnonzero(scores > 0)
            fresh = self.order[block * BLOCK + hit]
            numbers, products = np.append(numbers, fresh[fresh != skip]), np.append(
                products, scores[hit][fresh != skip]
            )
            best = np.lexsort((numbers, -products.round(12)))[:k]
            numbers, products = numbers[best], products[best]
            least = products[-1] if len(products) else 0.0
        return numbers, products


@dataclass
class ToxicityModel:
    """Labelled examples that hold a telling stem, and the share of label 1 among those that hold none."""

    vocabulary: dict[str, int]
    weights: np.ndarray
    keys: list
    labels: np.ndarray
    index: BlockIndex
    silent: float
    neighbours: int = 15
    odds: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self) -> None:
        self.openings = {s[:SHORTEST] for s in self.vocabulary}

    def terms(self, text: str) -> Counter:
        """How often each term occurs; nothing for a text without a telling stem."""
        return count_terms(text, self.vocabulary, self.openings)

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        # Squares of roots add up to the number of words, so the vector keeps each term's share of them.
        raw = {t: np.sqrt(n) * self.weights[t] for t, n in sorted(counts.items())}
        norm = np.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    def vote(self, vector: dict[int, float], skip: int = -1) -> tuple[float, np.ndarray]:
        """Mean label of the nearest examples, the nearer the weightier, and these examples."""
        numbers, near = self.index.nearest(vector, self.neighbours, skip) if vector else (
            np.empty(0, np.int64), np.empty(0)
        )
        if not len(numbers):
            return self.silent, numbers
        weight = 1 / (0.05 + 1 - near)
        return float((weight @ self.labels[numbers] + self.silent) / (weight.sum() + 1)), numbers

    def score(self, text: str) -> tuple[float, list]:
        votes, numbers = self.vote(self.vector(self.terms(text)))
        return votes, [self.keys[k] for k in numbers]


def count_terms(text: str, vocabulary: dict[str, int], openings: set[str]) -> Counter:
    found = words(text)
    likely = [w for w in found if w[:SHORTEST] in openings]
    longest = (next((vocabulary[s] for s in reversed(stems(w)) if s in vocabulary), None) for w in likely)
    counts = Counter(t for t in longest if t is not None)
    if counts and len(found) > counts.total():
        counts[OTHERS] = len(found) - counts.total()
    return counts


def number_terms(told: pd.DataFrame) -> dict[str, int]:
    """The term of each telling stem: the row, from 1, of the beginning of it that tells most.

    Endings would else spread the words of one stem over many terms, and its share of a text be lost.
    """
    gains = dict(zip(told["stem"], told["gain"], strict=True))
    rows = {s: k for k, s in enumerate(told["stem"], 1)}

    def tells(stem: str) -> tuple[float, int]:
        return round(gains[stem], 9), -len(stem)

    return {s: rows[max((b for b in stems(s) if b in gains), key=tells)] for s in rows}


def _telling(counts: DataFrame, ones: int, zeros: int, tested: int) -> DataFrame:
    """Rows of ``counts`` (stem, ones, zeros: texts of either label that hold it) whose frequency depends on the label.

    The log-likelihood ratio must exceed what the most extreme of so many tested stems reaches by chance, and
    label 1 must be at least twice or at most half as frequent as overall.
    """
    rate = (F.col("ones") + F.col("zeros")) / F.lit(max(1, ones + zeros))

    def gain(held: Column, total: int) -> Column:
        share = held / F.lit(max(1, total))
        with_it = F.when(held > 0, held * F.log(share / rate)).otherwise(0.0)
        return with_it + F.when(held < total, (F.lit(total) - held) * F.log((1 - share) / (1 - rate))).otherwise(0.0)

    # A large sample also shows slight differences, as between languages. They would match nearly all texts.
    lift = F.col("ones") / (F.col("ones") + F.col("zeros")) / F.lit(max(1, ones) / max(1, ones + zeros))
    beyond_chance = F.col("gain") > float(np.log(max(2, tested)) + 2)
    counts = counts.withColumn("gain", gain(F.col("ones"), ones) + gain(F.col("zeros"), zeros))
    return counts.filter(beyond_chance & ((lift >= 2) | (lift <= 0.5)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    limit: int = 20_000,
    neighbours: int = 15,
    count_limit: int = 100_000,
) -> ToxicityModel:
    """Learn from at most ``count_limit`` labelled texts which stems tell the labels apart, and keep ``limit`` as examples.

    Both are drawn evenly. ``labels`` has ``key`` and 0 or 1 in ``label``.
    """
    known = labelled_sample(docs, labels, key, text, label, max(count_limit, limit))
    sample = labelled_sample(known, known, "key", "text", "label", limit)

    # Near copies would make all their words look telling, so of each family of copies one text counts.
    def families(batches):
        for batch in batches:
            yield pd.DataFrame(
                {"label": batch["label"] > 0, "family": [family(words(t)) for t in batch["text"]], "key": batch["key"]}
            )

    def held(batches):
        found = {True: Counter(), False: Counter()}

        def rows() -> pd.DataFrame:
            stems_found = [*found[True].keys() | found[False].keys()]
            ones, zeros = ([found[one][s] for s in stems_found] for one in (True, False))
            return pd.DataFrame({"stem": stems_found, "ones": ones, "zeros": zeros})

        for batch in batches:
            for label, text in zip(batch["label"], batch["text"], strict=True):
                found[label].update({s for w in set(words(text)) for s in stems(w)})
                if len(found[label]) > COUNTED:
                    yield rows()
                    found = {True: Counter(), False: Counter()}
        if found[True] or found[False]:
            yield rows()

    kind = dict(sample.dtypes)["key"]
    heads = known.mapInPandas(
        families, f"label boolean, family long, key {kind}"
    ).groupBy("label", "family").agg(F.min("key").alias("key"))
    heads = store(heads, "families")
    totals = {r["label"]: r["count"] for r in heads.groupBy("label").count().collect()}
    ones, zeros = totals.get(True, 0), totals.get(False, 0)
    one_of_each = known.join(F.broadcast(heads.select("key").distinct()), "key")  # at most ``count_limit`` keys
    counts = one_of_each.select(F.col("label") > 0, "text").toDF("label", "text").mapInPandas(
        held, "stem string, ones long, zeros long"
    )
    counts = store(
        counts.groupBy("stem").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")), "stem_counts"
    )
    told = _telling(counts, ones, zeros, counts.count()).orderBy("stem").toPandas()
    vocabulary = number_terms(told)
    openings = {s[:SHORTEST] for s in vocabulary}

    def counted(batches):
        for batch in batches:
            rows = [count_terms(text, vocabulary, openings) for text in batch["text"]]
            out = pd.DataFrame(
                {
                    "key": batch["key"],
                    "label": batch["label"],
                    "terms": [list(r) for r in rows],
                    "counts": [list(r.values()) for r in rows],
                },
            )
            yield out[[bool(r) for r in rows]]

    rows = sample.mapInPandas(
        counted, f"key {kind}, label int, terms array<int>, counts array<int>"
    ).orderBy("key").toPandas()
    known = (rows["label"] > 0).to_numpy(np.float64)
    labels = {r["one"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("one")).count().collect()}
    hidden, others = int(labels.get(True, 0) - known.sum()), int(
        labels.get(False, 0) - (1 - known).sum()
    )  # examples without terms
    silent = (hidden + 0.5) / (hidden + others + 1)
    rarity = np.log((1 + ones + zeros) / (1 + told["ones"] + told["zeros"]).to_numpy(np.float64)) + 0.1
    weights = np.concatenate(([1.0], rarity))  # OTHERS first
    model = ToxicityModel(vocabulary, weights, rows["key"].tolist(), known, BlockIndex([], 0), silent, neighbours)
    vectors = [model.vector(dict(zip(t, c, strict=True))) for t, c in zip(rows["terms"], rows["counts"], strict=True)]
    model.index = BlockIndex(vectors, len(weights))
    if 0 < known.sum() + hidden < len(known) + hidden + others:
        votes = np.array([model.vote(v, skip=k)[0] for k, v in enumerate(vectors)] + [silent] * (hidden + others))
        model.odds = fit_odds(votes, np.concatenate([known, np.ones(hidden), np.zeros(others)]))
    return model


def score(text: Column, model: ToxicityModel, key_type: str = "long") -> Column:
    """A struct of the chance (score, 0 to 1) that a text has label 1 and the keys of the labelled texts that say so (evidence).

    Null and empty texts, like all without a telling stem, get the chance of such texts and no evidence.
    """

    @F.pandas_udf(f"score double, evidence array<{key_type}>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        votes, evidence = zip(*[model.score(t or "") for t in texts], strict=True) if len(texts) else ((), ())
        return pd.DataFrame({"score": chance(np.array(votes, np.float64), model.odds), "evidence": list(evidence)})

    return scored(text)
