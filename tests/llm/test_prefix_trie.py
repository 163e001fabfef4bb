"""The prefix trie against one built from Python lists, and the queue that spills."""

from __future__ import annotations

import hashlib
import random

from cartflow.llm import prefix_trie


def plain_trie(turns, members=()):
    """{(conversation, depth): (parent, n_convs, n_children, n_leaves, saved, members that end there)}"""
    talks = {c: [] for c in members}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    nodes = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            nodes.setdefault(tuple(talk[:d]), []).append(c)
    own = {n: (len(m) - 1) * len(n[-1][1]) if n else 0 for n, m in nodes.items()}
    under = lambda n: [x for x in nodes if x[: len(n)] == n]
    children = {n: sum(len(x) == len(n) + 1 for x in under(n)) for n in nodes}
    return {
        (min(m), len(n)): (
            min(nodes[n[:-1]]) if n else None, len(m), children[n], sum(not children[x] for x in under(n)),
            sum(own[x] for x in under(n)), sorted(c for c in m if len(talks[c]) == len(n)),
        )
        for n, m in nodes.items()
    }


def built(spark, turns, members=None):
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv long, turn int, role string, text string, depth string")
    ids = None if members is None else spark.createDataFrame([(m,) for m in members], "id long")
    nodes, ends = prefix_trie.build_trie(table.repartition(3), "conv", "turn", "role", "text", ids)
    digests = {(r.conversation, r.depth): r.digest for r in prefix_trie.digest_members(ends).collect()}
    found = {(r.conversation, r.depth): (r.parent, r.n_convs, r.n_children, r.n_leaves, r.subtree_saved) for r in nodes.collect()}
    stops = {}
    for r in ends.collect():
        stops.setdefault((r.conversation, r.depth), []).append(r.member)
    assert digests == {k: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in stops.items()}
    return {k: (*v, sorted(stops.get(k, []))) for k, v in found.items()}


def test_trie_equals_the_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IN_MEMORY", 3)
    draw, turns = random.Random(1), []
    for c in range(120):  # made-up talks that often begin alike
        turns += [(c, t, draw.choice(["user", None]), draw.choice(["hi", "yes", "nö 🙂"])) for t in range(draw.randint(1, 6))]
    turns += [(c, t, "user", "the same long talk") for c in range(200, 260) for t in range(9)]
    turns += [(300, None, "user", "first"), (300, 1, None, None), (None, 1, "user", "nobody"), (301, 1, "user", "x" * 50000)]
    members = [*range(120), *range(200, 260), 300, 301, 900, 901]
    assert built(spark, turns, members) == plain_trie(turns, members)


def test_repeated_turns_and_long_talks(spark):
    turns = [(1, 1, "a", "b"), (1, 1, "a", "b"), (2, 1, "a", "b")] + [(7, t, "user", str(t % 5)) for t in range(1500)]
    found = built(spark, turns)
    assert found[1, 1] == (1, 2, 1, 1, 1, [2]) and found[1, 2] == (1, 1, 0, 1, 0, [1])
    assert found[7, 1500] == (7, 1, 0, 1, 0, [7]) and found[1, 0][:4] == (None, 3, 2, 2)


def test_no_conversations(spark):
    assert built(spark, []) == {} == built(spark, [(None, 1, "user", "x")])
    assert built(spark, [], [5, 4]) == {(4, 0): (None, 2, 0, 1, 0, [4, 5])}


def test_queue_gives_tuples_in_order_though_it_spills():
    draw, queue, kept = random.Random(2), prefix_trie.SpillingQueue(10), []
    for _ in range(3000):
        if kept and draw.random() < 0.4:
            assert queue.least() == min(kept)
            kept.remove(item := queue.pop())
        else:
            kept.append((draw.randint(0, 99), draw.randint(0, 99)))
            queue.push(kept[-1])
    assert [queue.pop() for _ in kept] == sorted(kept) and queue.least() is None
