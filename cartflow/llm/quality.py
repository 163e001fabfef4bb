"""Text quality by the votes of similar labelled texts in a latent-semantic space.

Junk shows in how a text is written, not in what it says, so the terms are patterns: three
neighbouring characters by kind (capital, letter, digit, sign ...), and words that repeat the word
before them. Their TF-IDF vectors are reduced to the leading singular directions of the labelled
sample. Every text is compared with all labelled vectors, which travel with the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.labelled import chance, fit_odds, labelled_sample

#: Kinds of characters, by their UTF-8 bytes. Bytes outside ASCII are a kind of their own, as are controls.
KINDS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "abcdefghijklmnopqrstuvwxyz",
    "0123456789",
    " ",
    "\t\n\r",
    ".",
    ",;:",
    "!?",
    "'\"-()[]",
    "|",
    "#$%&*+/<=>@\\^_`{}~",
)
_KIND = np.full(256, len(KINDS), np.int64)
for _number, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _number
_KIND[128:] = len(KINDS) + 1
_N = len(KINDS) + 2
TERMS = _N**3 + 1


def pattern_counts(texts: list[str]) -> np.ndarray:
    """How often each pattern occurs in each text; the last column counts repeated words.

    Texts have spaces around them, so that no pattern reaches into another text.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    kinds = _KIND[np.frombuffer(b"".join([*[b"   " + r for r in raw], b"  "]), np.uint8)]
    triples = (kinds[:-2] * _N + kinds[1:-1]) * _N + kinds[2:]
    text = np.repeat(np.arange(len(raw)), [len(r) + 3 for r in raw])
    counts = np.bincount(text * TERMS + triples, minlength=len(raw) * TERMS).reshape(len(raw), TERMS)
    for row, words in zip(counts, map(bytes.split, raw), strict=True):
        row[-1] = sum(map(eq, words, words[1:]))
    return counts


@dataclass
class QualityModel:
    """Labelled vectors in latent space, and what brings a text there."""

    terms: np.ndarray  # patterns that the sample holds
    weights: np.ndarray  # their inverse document frequencies
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    odds: tuple[float, float] = (1.0, 0.0)

    def latent(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts, given their pattern counts; zero for texts without patterns."""
        return _unit(_unit(np.sqrt(counts[:, self.terms], dtype=np.float32) * self.weights) @ self.directions)

    def votes(self, vectors: np.ndarray, skip_best: bool = False) -> np.ndarray:
        """Mean label of the nearest labelled vectors, weighted by similarity, with the overall mean as a weak vote.

        Very short texts are near to nothing, so for them the overall mean counts more.
        """
        near = vectors @ self.vectors.T
        if skip_best:  # the vectors are the labelled ones themselves
            np.fill_diagonal(near, -np.inf)
        k = min(self.neighbours, near.shape[1] - skip_best)
        if k < 1:
            return np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        best = np.argpartition(near, -k, axis=1)[:, -k:]
        # Similarities crowd just below 1, so distances tell neighbours apart better.
        weight = 1 / (0.01 + 1 - np.take_along_axis(near, best, 1))
        return ((weight * self.labels[best]).sum(axis=1) + k * self.labels.mean()) / (weight.sum(axis=1) + k)

    def scores(self, texts: list[str]) -> np.ndarray:
        blocks = [self.votes(self.latent(pattern_counts(texts[i : i + 256]))) for i in range(0, len(texts), 256)]
        return chance(np.concatenate(blocks), self.odds) if blocks else np.empty(0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(counts: np.ndarray, labels: np.ndarray, size: int = 48, neighbours: int = 15) -> QualityModel:
    """A model from pattern counts of labelled texts. Without any example every text scores one half."""
    held = (counts > 0).sum(axis=0)
    terms = np.flatnonzero(held > min(2, len(counts) // 10))
    weights = (np.log((1 + len(counts)) / (1 + held[terms])) + 0.1).astype(np.float32)
    rows = _unit(np.sqrt(counts[:, terms], dtype=np.float32) * weights)
    _, directions = np.linalg.eigh(rows.T @ rows)
    model = QualityModel(
        terms,
        weights,
        directions[:, -size:].copy(),
        np.empty((0, size), np.float32),
        labels.astype(np.float32),
        neighbours,
    )
    model.vectors = model.latent(counts)
    if len(labels) > 1:
        model.odds = fit_odds(model.votes(model.vectors, skip_best=True), labels)
    return model


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int = 4000) -> QualityModel:
    """Learn from at most ``limit`` labelled texts, drawn evenly. ``labels`` has ``key`` and 0 or 1 in ``label``."""
    sample = labelled_sample(docs, labels, key, text, label, limit)

    def sparse(batches):
        for batch in batches:
            for some in range(0, len(batch), 256):
                part = batch.iloc[some : some + 256]
                counts = pattern_counts(part["text"].tolist())
                found = [np.flatnonzero(row) for row in counts]
                yield pd.DataFrame(
                    {
                        "label": part["label"].to_numpy(),
                        "terms": found,
                        "counts": [r[f] for r, f in zip(counts, found, strict=True)],
                    },
                )

    rows = sample.orderBy("key").select("label", "text").mapInPandas(
        sparse, "label int, terms array<int>, counts array<int>"
    ).toPandas()
    counts = np.zeros((len(rows), TERMS), np.float32)
    for row, terms, found in zip(counts, rows["terms"], rows["counts"], strict=True):
        row[terms] = found
    return fit(counts, rows["label"].to_numpy(np.int64))


def score(text: Column, model: QualityModel) -> Column:
    """The chance (double, 0 to 1) that a text has label 1. Null texts count as empty; equal texts score alike."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()), dtype="float64")

    return scored(text)
