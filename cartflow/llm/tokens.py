"""Byte-level BPE: encode texts to token ids and decode ids to texts.

Encoding guesses and then checks. Each word is cut greedily into the longest tokens that fit. A cut
is what merging would give exactly if every two neighbouring tokens are what merging gives for them
alone, so all neighbouring pairs of a batch are tested at once on arrays, and only words with a
failing pair are merged rule by rule.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level BPE cuts a text into words: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Encoded pieces of text that a worker remembers. At the limit it drops those that it has not met since
#: the last time it dropped any, which costs time, not results.
REMEMBERED = 150_000

# Signs that end a word of letters and are words of their own there.
_STOPS = frozenset(",.;:!?")

#: Words above so many bytes are merged one by one, the others together in arrays of equal width.
_SHORT = 48

_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for the 256 bytes: printable ones as they are, others from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """A vocabulary with its merge rules, from the text of a tokenizer JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        spelled = {
            word: bytes(letters[c] for c in word) for word in model["model"]["vocab"] if all(c in letters for c in word)
        }
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        vocab = {word: k for word, k in model["model"]["vocab"].items() if word in spelled and word not in special}
        self.size = max([*vocab.values(), *special.values()]) + 1
        self.bytes_of = [b""] * self.size
        for word, k in vocab.items():
            self.bytes_of[k] = spelled[word]
        for word, k in special.items():
            self.bytes_of[k] = word.encode()
        self.special = special
        self.special_cut = re.compile(
            "(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")"
        ) if special else None
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])

        # Each merge makes one token: its rank and parts describe how the token came about.
        self.rank = np.full(self.size, -1, np.int64)
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, rule in enumerate(model["model"]["merges"]):
            a, b = rule if isinstance(rule, list) else rule.split(" ")
            made = vocab[a + b]
            if self.rank[made] >= 0:
                raise ValueError(f"two merges make the token {a + b!r}")
            self.rank[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
            self.rules[vocab[a], vocab[b]] = rank, made
        codes = np.array([a * self.size + b for a, b in self.rules], np.int64)
        order = np.argsort(codes)
        self.rule_codes = np.append(codes[order], _NEVER)
        self.rule_ranks = np.append(np.array([r for r, _ in self.rules.values()], np.int64)[order], _NEVER)

        made = np.flatnonzero(self.rank >= 0)
        made = made[np.argsort(self.rank[made])]
        whole = np.ones(self.size, bool)  # tokens that merging gives for their own bytes
        for k, fits in zip(made, self.compatible(self.left[made], self.right[made], self.rank[made]), strict=True):
            whole[k] = fits and whole[self.left[k]] and whole[self.right[k]]
        self.made = np.zeros(len(self.rules) + 1, np.int64)  # the token that each rule makes
        self.made[self.rank[made]] = made
        self._grow_tree({self.bytes_of[k]: k for k in vocab.values() if whole[k]})
        self.lengths = np.fromiter(map(len, self.bytes_of), np.int64, self.size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.known: dict[str, bytes] = {}  # int32 ids of pieces of text that follow a space
        self.older: dict[str, bytes] = {}  # the same, not met for a while
        self.bare: dict[str, bytes] = {}  # ids of words without a space

    def _grow_tree(self, ids: dict[bytes, int]) -> None:
        """A prefix tree of the tokens as arrays: sorted edges (node * 256 + byte), their ends, and the token at each node."""
        nodes, edges = {b"": 0}, {}
        for token in ids:
            for stop in range(1, len(token) + 1):
                if token[:stop] not in nodes:
                    nodes[token[:stop]] = len(nodes)
                    edges[nodes[token[: stop - 1]] * 256 + token[stop - 1]] = nodes[token[:stop]]
        self.token_at = np.array([ids.get(prefix, -1) for prefix in nodes], np.int64)
        codes = sorted(edges)
        self.edges, self.edge_ends = np.array([*codes, _NEVER], np.int64), np.array(
            [*map(edges.get, codes), 0], np.int64
        )

    def _rule_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the rule that merges each pair, or never."""
        code = a * self.size + b
        found = np.searchsorted(self.rule_codes, code)
        return np.where(self.rule_codes[found] == code, self.rule_ranks[found], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of tokens, whether merging their joined bytes never merges across the border before ``until``.

        It undoes the merges inside both tokens, latest first, and looks at the two pieces that then
        touch at the border. They would have merged if their rule comes before the merges that took
        them away; of equal rules, the one further left goes first.
        """
        fits = np.ones(len(a), bool)
        left_until = np.full(len(a), _NEVER) if until is None else until.copy()
        right_until, x, y, at = left_until.copy(), a.copy(), b.copy(), np.arange(len(a))
        while len(at):
            rank = self._rule_ranks(x, y)
            crossed = (rank < left_until) & (rank <= right_until)
            fits[at[crossed]] = False
            x_rank, y_rank = self.rank[x], self.rank[y]
            on = ~crossed & ((x_rank >= 0) | (y_rank >= 0))
            undo_x = x_rank > y_rank
            left_until, right_until = np.where(undo_x, x_rank, left_until)[on], np.where(
                undo_x, right_until, y_rank
            )[on]
            x, y, at = np.where(undo_x, self.right[x], x)[on], np.where(undo_x, y, self.left[y])[on], at[on]
        return fits

    def longest_tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words cut from the left into the longest tokens that fit: token ids, and the word of each.

        All words walk down the prefix tree together, one byte a step, and one token a round.
        """
        text = np.frombuffer(b"".join([*words, b"\0"]), np.uint8)
        stop = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        at, word, ids, of = np.concatenate(([0], stop[:-1])), np.arange(len(words)), [], []
        on = at < stop
        at, word = at[on], word[on]
        while len(at):
            token, length = np.full(len(at), -1), np.zeros(len(at), np.int64)
            node, going, step = np.zeros(len(at), np.int64), np.arange(len(at)), 0
            while len(going):
                code = node * 256 + text[at[going] + step]
                found = np.searchsorted(self.edges, code)
                step += 1
                on = (self.edges[found] == code) & (at[going] + step <= stop[word[going]])
                going, node = going[on], self.edge_ends[found[on]]
                ends = self.token_at[node] >= 0
                token[going[ends]], length[going[ends]] = self.token_at[node[ends]], step
            ids.append(token)
            of.append(word)
            at = at + length
            on = at < stop[word]
            at, word = at[on], word[on]
        if not ids:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        order = np.argsort(of := np.concatenate(of), kind="stable")
        return np.concatenate(ids)[order], of[order]

    def merged(self, words: list[bytes]) -> list[list[int]]:
        """Each word merged rule by rule: always the earliest rule, and of its places the leftmost."""
        out: list[list[int]] = [[]] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for i in np.flatnonzero(lengths > _SHORT):
            out[i] = self._merged_long(words[i])
        for low, high in ((0, 8), (8, 12), (12, 20), (20, _SHORT)):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            raw = np.frombuffer(b"".join([words[i].ljust(high, b"\0") for i in rows]), np.uint8).reshape(-1, high)
            ids = np.where(np.arange(high) < lengths[rows, None], self.byte_ids[raw], -1)
            for i, row in zip(rows, self._merge_rows(ids).tolist(), strict=True):
                out[i] = row[: row.index(-1)] if row[-1] < 0 else row
        return out

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge within each row, one pair of every row at a time; -1 fills the rows' ends."""
        out, row, column = ids.copy(), np.arange(len(ids)), np.arange(ids.shape[1])
        ranks = np.full(ids.shape, _NEVER)
        ranks[:, :-1] = np.where(ids[:, 1:] >= 0, self._rule_ranks(ids[:, :-1], ids[:, 1:]), _NEVER)
        while len(row):
            place = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(row)), place]
            done = rank == _NEVER
            out[row[done]] = ids[done]
            ids, ranks, row, place, rank = ids[~done], ranks[~done], row[~done], place[~done], rank[~done]
            every, made = np.arange(len(row)), self.made[np.where(rank == _NEVER, 0, rank)]
            ids[:, :-1] = np.where(column[:-1] > place[:, None], ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(column[:-1] >= place[:, None], ranks[:, 1:], ranks[:, :-1])
            ids[:, -1], ranks[:, -1] = -1, _NEVER
            ids[every, place] = made
            after = ids[every, np.minimum(place + 1, len(column) - 1)]
            ranks[every, place] = np.where(after >= 0, self._rule_ranks(made, after), _NEVER)
            left = every[place > 0]
            ranks[left, place[left] - 1] = self._rule_ranks(ids[left, place[left] - 1], made[left])
        return out

    def _merged_long(self, word: bytes) -> list[int]:
        """The same for one word with a heap, whose time hardly grows faster than the word."""
        ids = [int(self.byte_ids[b]) for b in word]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        waiting = [(*self.rules[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.rules]
        waiting = [(rank, i, made, a, b) for rank, made, i, a, b in waiting]
        heapq.heapify(waiting)
        while waiting:
            _, i, made, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (rule := self.rules.get((ids[k], ids[after[k]]))):
                    heapq.heappush(waiting, (rule[0], k, rule[1], ids[k], ids[after[k]]))
        return [k for k in ids if k >= 0]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word as int32 bytes."""
        ids, word = self.longest_tokens(words)
        first = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[first] * self.size + ids[first + 1], return_inverse=True)
        failing = ~self.compatible(pairs // self.size, pairs % self.size)[which]
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        raw = ids.astype(np.int32).tobytes()
        out = [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        again = np.unique(word[first[failing]])
        for i, merged in zip(again.tolist(), self.merged([words[i] for i in again]), strict=True):
            out[i] = array("i", merged).tobytes()
        return out

    def _learn(self, pieces: list[str], firsts: list[str]) -> dict[str, bytes]:
        """Encode new pieces of text that follow a space, and return the ids of first pieces, which none precedes."""
        signs = {
            p: (
                " " + p[:-1], p[-1]
            ) if p[-1:] in _STOPS and p[:-1].isalpha() else WORDS.findall(" " + p) for p in pieces if not p.isalpha()
        }
        heads = {p: WORDS.findall(p) for p in firsts}
        words = set(chain.from_iterable(signs.values()))
        spaced = {w[1:] for w in words if w[0] == " " and w[1:] not in signs}.difference(self.known)
        spaced = [*spaced.union(p for p in pieces if p not in signs)]
        bare = {w for w in words if w[0] != " " or w[1:] in signs}.union(chain.from_iterable(heads.values()))
        bare = [*bare.difference(self.bare)]
        ids = self.encode_words([w.encode("utf-8", "replace") for w in [*[" " + w for w in spaced], *bare]])
        self.known.update(zip(spaced, ids))
        self.bare.update(zip(bare, ids[len(spaced) :], strict=True))
        known, others = self.known, self.bare
        known.update({p: b"".join([others[w] if w in others else known[w[1:]] for w in ws]) for p, ws in signs.items()})
        return {p: b"".join([others[w] for w in ws]) for p, ws in heads.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text as int32 arrays; special tokens in a text count as such."""
        parts: list[list[str | int]] = []
        for text in texts:
            if self.special_cut and any(s in text for s in self.special):
                parts.append([self.special.get(p, p) for p in self.special_cut.split(text)])
            else:
                parts.append([text])
        cut = [[p if isinstance(p, int) else _pieces(p) for p in text] for text in parts]
        runs = [p for text in cut for p in text if not isinstance(p, int)]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        if len(self.bare) > REMEMBERED:
            self.bare = {}
        new: set[str] = set()
        for run in runs:
            new.update(run[1:])
        new.difference_update(self.known)
        met = new.intersection(self.older)
        self.known.update({p: self.older[p] for p in met})
        heads = self._learn([*new.difference(met)], [run[0] for run in runs])
        known = self.known.__getitem__

        def joined(run: list[str] | int) -> bytes:
            return np.int32(run).tobytes() if isinstance(run, int) else heads[run[0]] + b"".join(map(known, run[1:]))

        return [np.frombuffer(b"".join(map(joined, text)), np.int32) for text in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ids) else 0)
        return self.spelling[places].tobytes().decode("utf-8", "replace")


def _pieces(text: str) -> list[str]:
    """``text`` cut before each space that a non-space follows, where words never span; these spaces are left out."""
    pieces = text.split(" ")
    if not _WIDE_SPACE.search(text):
        return pieces
    out = pieces[:1]
    for p in pieces[1:]:
        if p and not p[0].isspace():
            out.append(p)
        else:
            out[-1] += " " + p
    return out


_WIDE_SPACE = re.compile(r" (?:\s|$)")


@lru_cache(maxsize=2)
def _loaded(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def encode(text: Column, definition: str) -> Column:
    """Token ids (array<int>) of a text column; null texts count as empty.

    ``definition`` is the content of a tokenizer JSON file of the byte-level BPE kind, without
    normalising or prefix space. It travels with the job, so executors need no such file. Special
    tokens are recognised in texts and never added.
    """

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(_encoded(texts, definition), dtype=object)

    return encoded(text)


def _encoded(texts: pd.Series, definition: str) -> list[np.ndarray]:
    bpe, texts, out = _loaded(definition), texts.fillna("").tolist(), []
    for some in range(0, len(texts), 500):  # bounds the cut-up texts held at a time
        out += bpe.encode(texts[some : some + 500])
    return out


def round_trip(text: Column, definition: str) -> Column:
    """A struct of a text's token ids (ids) and the text they decode to (decoded), encoding it only once.

    Spark would encode anew for each column that is made from ``encode``.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def encoded_and_decoded(texts: pd.Series) -> pd.DataFrame:
        ids, bpe = _encoded(texts, definition), _loaded(definition)
        columns = {"ids": ids, "decoded": [*map(bpe.decode, ids)]}
        return pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in columns.items()})

    return encoded_and_decoded(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of an array<int> of token ids; null for null."""

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        bpe = _loaded(definition)
        return pd.Series([None if a is None else bpe.decode(a) for a in arrays], dtype=object)

    return decoded(ids)
