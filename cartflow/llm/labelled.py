"""What the nearest-neighbour scorers share: a bounded sample of labelled texts, and calibrated votes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.tables import store


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled texts as (label, text), the same ones at every run.

    Keys are drawn by hash, so the sample is even over the table. Rows with a null key or label are
    left out, null texts count as empty, and of rows that share a key one is taken.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    share = min(1.0, 1.2 * limit / max(1, known.count()))
    drawn = known.withColumn("draw", F.xxhash64("key")).filter(F.abs(F.col("draw") / F.lit(2.0**63)) <= share)
    drawn = drawn.orderBy("draw", "key", "label").limit(limit)  # a few rows of two numbers
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = texts.join(F.broadcast(drawn), "key").groupBy("key").agg(F.min(F.struct("label", "text")).alias("row"))
    return store(found.select("key", "row.label", "row.text"), "labelled_sample")


def fit_odds(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn votes into chances (Platt scaling), found by Newton steps.

    Targets stay off 0 and 1 by one example's worth, so that clean separation gives no infinite slope.
    """
    ones = labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.column_stack([votes, np.ones(len(votes))])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (target - chance) - 1e-3 * at)
        at += np.clip(step, -5, 5)
    return float(max(at[0], 1e-6)), float(at[1])


def chance(votes: np.ndarray, odds: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(votes * odds[0] + odds[1], -30, 30)))
