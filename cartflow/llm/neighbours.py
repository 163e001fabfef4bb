"""Nearest vectors by counting collisions on single projections.

Every vector is projected on many directions, and each direction keeps its values in order. A query
opens a window around its own value on every direction. Near vectors fall into most of these windows,
so only vectors that reach a threshold of collisions are measured. If too few of them turn out near,
all windows grow and the same ordered values are counted again (virtual rehashing, as in QALSH by
Huang et al., 2015).

Nearness is the greatest inner product. One more component lifts all vectors to the length of the
longest, which makes the greatest product the least distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.tables import small_side

#: Vectors and queries that one task compares.
BLOCK, QUERIES = 8192, 2048


@dataclass(frozen=True)
class Search:
    """How widely to look: more directions and a lower threshold find more, and measure more vectors."""

    directions: int = 64
    #: Half of a window, in multiples of the radius searched.
    reach: float = 1.6
    #: Standard deviations by which a vector at the radius may fall short of its expected collisions.
    slack: float = 0.5
    #: How much the radius grows from one round to the next.
    growth: float = 1.1
    #: The first radius, as a share of the distance to the second nearest of a small sample.
    start: float = 0.95


def search_block(
    keys: np.ndarray,
    base: np.ndarray,
    asked: np.ndarray,
    wanted: np.ndarray,
    k: int,
    enough: int,
    longest: float,
    how: Search,
):
    """For each wanted vector up to ``k`` of the nearest in ``base``, at least ``enough``: (query, key, product) arrays.

    ``asked`` holds the queries' keys; a query never finds its own.
    """
    size, width = len(base), base.shape[1] + 1
    random = np.random.default_rng(7)
    turns = [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(-(-how.directions // width))]
    directions = np.concatenate(turns, axis=1)[
        :, : how.directions
    ] * np.sqrt(width)  # at right angles, which evens the counts
    lifted = np.column_stack([base, np.sqrt(np.maximum(0, longest**2 - (base**2).sum(axis=1)))]) / longest
    values = (lifted @ directions).T
    order = np.argsort(values, axis=1, kind="stable").astype(np.int32)
    values = np.take_along_axis(values, order, axis=1)
    norms = np.linalg.norm(wanted, axis=1)
    unit = wanted / norms[:, None]
    centres = unit @ directions[:-1]
    # A vector at the radius falls into a window with this chance, whatever the radius.
    chance = _within(how.reach)
    most_misses = how.directions * (1 - chance) + how.slack * np.sqrt(how.directions * chance * (1 - chance))

    sample = lifted[:: max(1, size // 512), :-1]
    first = np.sort(unit @ sample.T, axis=1)[:, -min(len(sample), 2)]
    radius = np.maximum(how.start * np.sqrt(np.maximum(0, 2 - 2 * first)), 1e-3)
    on, found = np.arange(len(wanted)), [(np.empty(0, np.int64), np.empty(0)) for _ in wanted]
    while len(on):
        half = how.reach * radius[on]
        low = np.column_stack(
            [np.searchsorted(row, c - half, "left") for row, c in zip(values, centres[on].T, strict=True)]
        )
        high = np.column_stack(
            [np.searchsorted(row, c + half, "right") for row, c in zip(values, centres[on].T, strict=True)]
        )
        short = []
        for query, lows, highs in zip(on.tolist(), low.tolist(), high.tolist(), strict=True):
            # Most vectors lie within the windows, so those outside are counted, from both ends of the order.
            outside = [row[:a] for row, a in zip(order, lows, strict=True)] + [
                row[b:] for row, b in zip(order, highs, strict=True)
            ]
            near = np.bincount(np.concatenate(outside), minlength=size) <= most_misses
            near[found[query][0]] = False
            near = np.flatnonzero(near)
            numbers = np.append(found[query][0], near)
            products = np.append(found[query][1], base[near] @ wanted[query])
            found[query] = numbers, products
            least = (1 - radius[query] ** 2 / 2) * longest * norms[query]
            others = keys[numbers] != asked[query]
            if (products[others] >= least).sum() < enough and len(numbers) < size:
                short.append(query)
        on = np.array(short, np.int64)
        radius[on] *= np.where(radius[on] < 2, how.growth, 8)
    out = []
    for query, (numbers, products) in enumerate(found):
        others = keys[numbers] != asked[query]
        numbers, products = numbers[others], products[others]
        best = np.lexsort((keys[numbers], -products))[:k]
        out.append((np.full(len(best), asked[query]), keys[numbers[best]], products[best]))
    return out


def _within(limit: float) -> float:
    """The chance that a standard normal value is within ``limit`` of 0."""
    return erf(limit / sqrt(2))


def _usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite, and some not 0."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, key: str, vector: str, asked: Column, k: int = 20, how: Search = Search()
) -> DataFrame:
    """The ``k`` nearest vectors of each row that satisfies ``asked``: (query, rank, key, product).

    ``product`` is the inner product of the original vectors in double precision; ties go to smaller
    keys. The search is approximate: it may miss a near vector, but never returns fewer than ``k`` where
    there are as many. Vectors that are null, zero or hold a component that is null or not finite take
    no part, nor do rows with a null key. Vectors of different lengths are never neighbours. Of rows
    that share a key, one counts; a query never finds its own key.
    """
    rows = vectors.select(
        F.col(key).alias("key"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(asked, F.lit(False)).alias("asks"),
    )
    rows = rows.filter(F.col("key").isNotNull() & _usable(F.col("vector"))).withColumn("width", F.size("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    sizes = rows.groupBy("width").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
        F.greatest(F.lit(1), F.ceil(F.count_if("asks") / QUERIES)).cast("int").alias("parts"),
        F.max(length).alias("longest"),
    )
    rows = rows.join(small_side(sizes), "width")
    spread = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    base = rows.select(
        "width", "blocks", "longest", "key", "vector", spread("blocks").alias("block"), each("parts").alias("part")
    )
    # New names tell the two sides apart, as both come from the same rows.
    named = [F.col(c).alias(c) for c in ("width", "key", "vector")]
    queries = rows.filter("asks").select(*named, spread("parts").alias("part"), each("blocks").alias("block"))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        held, wanted = _one_of_each(held), _one_of_each(wanted)
        if not len(held) or not len(wanted):
            return pd.DataFrame({"query": [], "key": [], "product": []})
        share = k / held["blocks"].iloc[0]  # of the k nearest, so many are in this block, give or take
        enough = k if share == k else min(k, ceil(share + sqrt(share)))
        arrays = (
            held["key"].to_numpy(), np.stack(held["vector"]), wanted["key"].to_numpy(), np.stack(wanted["vector"])
        )
        found = search_block(*arrays, k, enough, held["longest"].iloc[0], how)
        return pd.DataFrame(
            {
                name: np.concatenate(x) for name,
                x in zip(("query", "key", "product"), zip(*found, strict=True), strict=True)
            },
        )

    groups = ["width", "block", "part"]
    kind = dict(rows.dtypes)["key"]
    found = base.groupBy(*groups).cogroup(queries.groupBy(*groups)).applyInPandas(
        search, f"query {kind}, key {kind}, product double"
    )
    order = Window.partitionBy("query").orderBy(F.desc("product"), "key")
    return found.withColumn(
        "rank", F.row_number().over(order)
    ).filter(F.col("rank") <= k).select("query", "rank", "key", "product")


def _one_of_each(rows: pd.DataFrame) -> pd.DataFrame:
    if rows["key"].duplicated().any():
        rows = rows.assign(order=rows["vector"].map(tuple)).sort_values(["key", "order"]).drop_duplicates("key")
    return rows
