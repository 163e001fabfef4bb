"""Connected components of a link table, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.tables import store


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long) but the roots, the least node of each component.

    Rounds of two steps (Kiveris et al., Connected components in MapReduce and beyond, 2014) hang
    each node's neighbours on the least node near it until only stars are left, which takes a number
    of rounds in the order of the logarithm of the longest chain. No step gathers a node's
    neighbours: their minimum is pre-aggregated and joined back, so a hub splits like any skewed join key.
    Null ends and links of a node with itself are left out.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = store(edges.distinct(), "links")
    seen = None
    while (mark := _fingerprint(edges)) != seen:
        seen = mark
        edges = store(_hang_lower(_hang_higher(edges)), "links")
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum, by which a round that changed nothing is seen."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _hang_higher(edges: DataFrame) -> DataFrame:
    """Hang every node's higher neighbours on the least of the node and its neighbours."""
    both = edges.select(F.col("node").alias("at"), F.col("root").alias("near")).union(
        edges.select(F.col("root").alias("at"), F.col("node").alias("near"))
    )
    least = both.groupBy("at").agg(F.min("near").alias("least"))
    return (
        both.filter("near > at")
        .join(least, "at")
        .select(F.col("near").alias("node"), F.least("at", "least").alias("root"))
        .distinct()
    )


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Hang every node and its lower neighbours on the least of these neighbours."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").filter("root > least").select(
        F.col("root").alias("node"), F.col("least").alias("root")
    )
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()
