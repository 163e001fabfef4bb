"""Ranked lexical search in a K2-treap, a compressed quadtree over the grid of terms and documents.

A point of the grid is a term in a document, and its weight is what the term adds to the document's
score, but for the term's own rarity. Every cell of the quadtree that holds a point knows the greatest weight
in it. The rows of a query's terms descend together: the cells they pass at a range of documents bound
the score of every document there. The most promising ranges split first, and a range that cannot
reach the best documents found is left whole. The results are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.tables import store

#: Queries that travel with a job; more take further jobs.
QUERIES = 5000
#: Documents in one treap.
DOCUMENTS = 8192
#: Ranges of documents that split at a time.
RANGES = 256

# ASCII letters in small, and a space for every other ASCII character but digits. Other bytes belong to words.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and characters beyond ASCII, with A-Z in small."""
    return text.encode("utf-8", "replace").translate(_LETTERS).split()


def impact(times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds for each point of its rarity, in whole numbers: more for more occurrences, less in long documents."""
    measure = 75 + 25 * length * documents // max(1, total)
    return 1_000_000_000 * times // (1000 * times + 12 * measure)


def rarity(held: int, documents: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2^32 with a free place after each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class K2Treap:
    """The quadtree of points (row, column) with positive weights; cell 0 stands for all empty ones."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray):
        self.levels = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        codes = _spread(rows.astype(np.int64)) << 1 | _spread(columns.astype(np.int64))
        order = np.argsort(codes)
        codes, weights = codes[order], weights[order]
        greatest, parts, first = [np.zeros(1, np.int64), weights], [np.zeros((1 + len(codes), 4), np.int64)], 1
        for _ in range(self.levels):
            heads = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            parent = np.cumsum(np.diff(codes >> 2, prepend=-1) != 0) - 1
            inside = np.zeros((len(heads), 4), np.int64)
            inside[parent, codes & 3] = first + np.arange(len(codes))
            first += len(codes)
            codes = codes[heads] >> 2
            weights = np.maximum.reduceat(weights, heads) if len(heads) else weights
            greatest.append(weights)
            parts.append(inside)
        self.greatest, self.parts = np.concatenate(greatest), np.concatenate(parts)
        self.root = first if len(codes) else 0

    def best(self, rows: np.ndarray, factors: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
        """Columns and their sums of weights times factors over ``rows``, the most promising first.

        The caller puts the sum worth finding into the yielded list; columns below it may be left out.
        """
        inside = rows < 1 << self.levels  # the grid ends at its last point
        rows, factors = rows[inside], factors[inside]
        wanted, order = [max(1, least)], count()
        start = np.full((1, len(rows)), self.root)
        waiting = [(-int(self.greatest[self.root] * factors.sum()), next(order), self.levels, np.zeros(1, np.int64), start)]
        while waiting and -waiting[0][0] >= wanted[0]:
            _, _, level, columns, cells = heapq.heappop(waiting)
            if level == 0:
                yield columns, self.greatest[cells] @ factors, wanted
                continue
            level -= 1
            half = (rows >> level & 1) * 2
            cells = np.concatenate([self.parts[cells, half], self.parts[cells, half + 1]])
            columns = np.concatenate([columns, columns + (1 << level)])
            bounds = self.greatest[cells] @ factors
            good = np.flatnonzero(bounds >= wanted[0])
            good = good[np.argsort(-bounds[good], kind="stable")]
            for some in range(0, len(good), RANGES):
                part = good[some : some + RANGES]
                heapq.heappush(waiting, (-int(bounds[part[0]]), next(order), level, columns[part], cells[part]))


@dataclass
class Query:
    """The rows of a query's terms, each with its rarity times its occurrences, and the best documents so far."""

    rows: np.ndarray
    factors: np.ndarray
    k: int
    keys: np.ndarray
    scores: np.ndarray

    def search(self, treap: K2Treap, keys: np.ndarray) -> None:
        least = int(self.scores[-1]) if len(self.scores) == self.k else 0
        for columns, scores, wanted in treap.best(self.rows, self.factors, least):
            all_keys, all_scores = np.append(self.keys, keys[columns]), np.append(self.scores, scores)
            best = np.lexsort((all_keys, -all_scores))[: self.k]
            self.keys, self.scores = all_keys[best], all_scores[best]
            if len(best) == self.k:
                wanted[0] = max(1, int(self.scores[-1]))


def _postings(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and which of the vocabulary it holds how often."""

    def found(batches):
        for batch in batches:
            lengths, terms, times = [], [], []
            for words in map(terms_of, batch["text"]):
                held = Counter(filter(None, map(vocabulary.get, words)))
                lengths.append(len(words))
                terms.append(list(held))
                times.append(list(held.values()))
            yield pd.DataFrame({"key": batch["key"], "length": lengths, "terms": terms, "times": times})

    texts = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    schema = "key long, length long, terms array<int>, times array<int>"
    return store(texts.filter("key is not null").mapInPandas(found, schema), "postings")


def _search(docs: DataFrame, key: str, text: str, queries: list[Counter], k: int) -> DataFrame:
    """The ``k`` best documents of each query (number, key, score) that every task found."""
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*queries)), 1)}
    postings = _postings(docs, key, text, vocabulary)
    documents, total = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Terms of like frequency lie next to each other, so that a cell's greatest weight says much about each.
    row_of = np.zeros(len(vocabulary) + 1, np.int64)
    row_of[sorted(held, key=lambda t: (-held[t], t))] = np.arange(len(held))
    sides = []
    for terms in queries:
        known = [(vocabulary[t], n) for t, n in sorted(terms.items()) if vocabulary[t] in held]
        factors = [rarity(held[t], documents) * n for t, n in known]
        sides.append((row_of[[t for t, _ in known]].astype(np.int64), np.array(factors, np.int64)))

    def searched(batches):
        none = np.empty(0, np.int64)
        open_queries = [Query(rows, factors, k, none, none) for rows, factors in sides]

        def look_through(blocks: list[pd.DataFrame]) -> None:
            block = pd.concat(blocks)
            sizes = block["terms"].map(len).to_numpy()
            if not sizes.sum():
                return
            times = np.concatenate(block["times"].to_numpy()).astype(np.int64)
            weights = impact(times, np.repeat(block["length"].to_numpy(), sizes), documents, total)
            rows = row_of[np.concatenate(block["terms"].to_numpy())]
            treap, keys = K2Treap(rows, np.repeat(np.arange(len(block)), sizes), weights), block["key"].to_numpy()
            for query in open_queries:
                if len(query.rows):
                    query.search(treap, keys)

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= DOCUMENTS:
                look_through(waiting)
                waiting = []
        if waiting:
            look_through(waiting)
        for number, query in enumerate(open_queries):
            yield pd.DataFrame({"number": number, "key": query.keys, "score": query.scores})

    return postings.mapInPandas(searched, "number int, key long, score long")


def rank_documents(
    docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, k: int = 20
) -> DataFrame:
    """The ``k`` documents of highest score for each item: (item, rank, key, score), ranks from 1.

    A term counts the more the fewer documents hold it and the more often it occurs, in the item as well;
    long documents count less. Only scores above 0 are given, equal ones in the order of keys, which are
    whole numbers. Documents without a key take no part. Null texts have no terms. Each row of ``items`` is
    a query of its own, also if rows repeat.
    """
    spark, results = docs.sparkSession, []
    kind = items.select(F.col(item_key).alias("item")).schema["item"].dataType.simpleString()
    rows = items.select(F.col(item_key).alias("item"), F.coalesce(item_text, F.lit("")).alias("text"))
    for block in batched(rows.toLocalIterator(), QUERIES):
        found = _search(docs, key, text, [Counter(terms_of(r["text"])) for r in block], k)
        names = spark.createDataFrame([(n, r["item"]) for n, r in enumerate(block)], f"number int, item {kind}")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "key")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        results.append(best.join(F.broadcast(names), "number").select("item", "rank", "key", "score"))
    if not results:
        return spark.createDataFrame([], f"item {kind}, rank int, key long, score long")
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
