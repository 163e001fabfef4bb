"""The prefix trie of conversations: which begin alike, and what sharing their beginnings saves.

A node is a sequence of turns with which some conversation begins. It is named after the least of
these conversations and its depth, so all nodes of a name lie on one path. Totals over subtrees come from
time-forward processing: nodes are sorted by level, deepest first, and each sends what it has gathered to its parent
through a priority queue, which holds it until the parent's turn comes. This happens within shards of
whole subtrees first. The few nodes above them take the totals of the shards' roots and go on in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.tables import store

#: Messages that a queue keeps in memory; more go to the executor's scratch folder in sorted runs.
IN_MEMORY = 1_000_000

_NODE = "conversation long, depth long, parent long, n_convs long, saved long"


class SpillingQueue:
    """A priority queue of tuples, least first, that keeps at most ``limit`` of them in memory."""

    def __init__(self, limit: int):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self._add_run(self._spilled(sorted(self.heap)))
            self.heap = []

    @staticmethod
    def _spilled(items: list[tuple]) -> Iterator[tuple]:
        # Where Spark itself spills. The file has no name and goes with the task.
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        file = tempfile.TemporaryFile(dir=folder)
        for some in range(0, len(items), 10_000):
            pickle.dump(items[some : some + 10_000], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(0, len(items), 10_000):
                    yield from pickle.load(file)

        return read()

    def _add_run(self, run: Iterator[tuple]) -> None:
        first = next(run, None)
        if first is not None:
            heapq.heappush(self.runs, (first, id(run), run))

    def least(self) -> tuple | None:
        heads = [queue[0] for queue in (self.heap, [self.runs[0][0]] if self.runs else []) if queue]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, _, run = heapq.heappop(self.runs)
            self._add_run(run)
            return item
        return heapq.heappop(self.heap)


def _pass_up(nodes: DataFrame) -> DataFrame:
    """Nodes with their subtrees' totals, from partitions that are sorted by depth, deepest first, and conversation.

    A node starts with the totals it has (n_children, n_leaves, subtree_saved) and sends its own to its
    parent in the same partition unless it is ``top``.
    """
    limit = IN_MEMORY

    def passed(batches):
        queue = SpillingQueue(limit)
        for batch in batches:
            children, leaves, sums = [], [], []
            columns = ("conversation", "depth", "parent", "saved", "n_children", "n_leaves", "subtree_saved", "top")
            for name, depth, parent, saved, n_children, n_leaves, total, top in zip(
                *(batch[c].tolist() for c in columns), strict=True
            ):
                total += saved
                while (head := queue.least()) and head[:2] == (-depth, name):
                    _, _, more_leaves, more_saved = queue.pop()
                    n_children, n_leaves, total = n_children + 1, n_leaves + more_leaves, total + more_saved
                n_leaves = n_leaves or 1
                if not top:
                    queue.push((1 - depth, int(parent), n_leaves, total))
                children.append(n_children)
                leaves.append(n_leaves)
                sums.append(total)
            yield batch.assign(n_children=children, n_leaves=leaves, subtree_saved=sums)

    return nodes.mapInPandas(passed, nodes.schema)


def _totals(*columns: str) -> list[Column]:
    return [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns]


def build_trie(
    turns: DataFrame, conversation: str, turn: str, role: str, text: str, members: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for each conversation the node at which it ends.

    Nodes have ``conversation`` (the least that begins so), ``depth``, ``parent`` (the parent's
    conversation, null at the root), ``n_convs`` that begin so, ``n_children``, ``n_leaves`` in the subtree and
    ``subtree_saved``: the characters that need no second look if common beginnings are read once. Ends have
    (conversation, depth) of the node and the ``member`` that ends there.

    Turns follow their number, null first, turns with the same number their role and a hash of their text.
    Null roles and texts count as empty; repeated rows are turns of their own. ``members`` may name
    conversations in its first column, also such without turns; they end at the root. Conversations are whole
    numbers; rows without one take no part. No conversation gives no node.
    """
    role_, text_ = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    rows = turns.select(
        F.col(conversation).cast("long").alias("member"),
        F.col(turn).alias("turn"),
        role_.alias("role"),
        F.xxhash64(role_, text_).alias("a"),
        F.xxhash64(F.lit("b"), role_, text_).alias("b"),
        F.length(text_).cast("long").alias("size"),
    ).filter("member is not null")
    in_order = Window.partitionBy("member").orderBy("turn", "role", "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # A beginning is known by two 64-bit sums of its turns' hashes, each of which covers the turn's place too.
    placed = rows.withColumn("depth", F.row_number().over(in_order).cast("long"))
    beginnings = placed.select(
        "member",
        "depth",
        "size",
        F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("b", "depth")).over(so_far).alias("b"),
    )
    beginnings = store(beginnings, "beginnings")

    known = beginnings.filter("depth = 1").select("member")
    if members is not None:
        known = known.unionByName(members.select(F.col(members.columns[0]).cast("long").alias("member")).dropna()).distinct()
    known = store(known, "members")
    least, count = known.agg(F.min("member"), F.count(F.lit(1))).first()
    # Above the cut lie at most as many nodes as there are turns divided by it, below it subtrees of so many members.
    cut = math.isqrt(count) + 1

    nodes = beginnings.groupBy("a", "b").agg(F.min("member").alias("conversation"), F.count(F.lit(1)).alias("n_convs"))
    path = Window.partitionBy("member").orderBy("depth")
    low = F.when(F.col("n_convs") <= cut, F.struct("conversation", "depth"))
    named = beginnings.join(nodes, ["a", "b"]).select(
        "member",
        "conversation",
        "depth",
        "n_convs",
        (F.col("size") * (F.col("n_convs") - 1)).alias("saved"),
        F.lag("conversation", 1, least).over(path).alias("parent"),
        F.lead("depth").over(path).isNull().alias("last"),
        F.first(low, ignorenulls=True).over(path.rowsBetween(Window.unboundedPreceding, 0)).alias("shard"),
    )
    named = store(named.filter(F.col("last") | (F.col("member") == F.col("conversation"))), "named_beginnings")

    each = named.filter(F.col("member") == F.col("conversation"))
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "subtree_saved")]
    top = (F.col("shard.depth") == F.col("depth")).alias("top")
    below = each.filter("shard is not null").select(*_columns(), *zeros, top, "shard")
    below = below.repartition("shard").sortWithinPartitions(F.desc("depth"), "conversation").drop("shard")
    below = store(_pass_up(below), "trie_shards")

    gathered = below.filter("top").groupBy("parent", F.col("depth") - 1).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("subtree_saved").alias("subtree_saved")
    ).toDF("conversation", "depth", "n_children", "n_leaves", "subtree_saved")
    root = turns.sparkSession.createDataFrame([(least, 0, least, count, 0)] if count else [], _NODE)
    above = each.filter("shard is null").select(*_columns()).unionByName(root)
    above = above.join(gathered, ["conversation", "depth"], "left").select(
        *_columns(), *_totals("n_children", "n_leaves", "subtree_saved"), (F.col("depth") == 0).alias("top")
    )
    above = _pass_up(above.repartition(1).sortWithinPartitions(F.desc("depth"), "conversation"))

    without_turns = known.join(beginnings.filter("depth = 1").select("member"), "member", "left_anti")
    at_root = without_turns.select(F.lit(least).cast("long").alias("conversation"), F.lit(0).cast("long").alias("depth"), "member")
    ends = named.filter("last").select("conversation", "depth", "member").unionByName(at_root)
    found = below.unionByName(above).drop("top", "saved")
    return found.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))), ends


def _columns() -> list[str]:
    return [column.split()[0] for column in _NODE.split(", ")]


def digest_members(ends: DataFrame) -> DataFrame:
    """The SHA-256 (digest) of each node's members in numerical order, joined by commas: (conversation, depth, digest).

    Members stream through the digest, so a node may hold more of them than fit into memory.
    """

    def digested(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for name, depth, member in zip(*(batch[c].tolist() for c in ("conversation", "depth", "member")), strict=True):
                if node == (name, depth):
                    digest.update(b",%d" % member)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (name, depth), hashlib.sha256(b"%d" % member)
            yield pd.DataFrame(done, columns=["conversation", "depth", "digest"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conversation", "depth", "digest"])

    ordered = ends.repartition("conversation", "depth").sortWithinPartitions("conversation", "depth", "member")
    return ordered.mapInPandas(digested, "conversation long, depth long, digest string")
