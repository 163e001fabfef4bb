"""Byte-level BPE with the tokenizers library, from a file of token ranks, over Arrow batches.

The library merges characters, so each of the 256 bytes stands for a character of its own, and the
ranks become merge rules of such characters. Texts are cut at spaces, where words never span, and only
pieces that a worker has not met yet go through the library. Decoding looks up the bytes of each token;
a character whose bytes lie in several tokens comes together again.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, letters, digits, other signs, white space: no token spans two of these words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces of text that a worker remembers; beyond it starts anew, which costs time, not results.
REMEMBERED = 400_000
#: Texts that are cut up at a time.
BATCH = 1000

# A space that more white space or the end follows belongs to the word before it or stands alone.
_WIDE = r" (?:[\s\x0B\x{1C}-\x{1F}\x{85}\pZ]|$)"
_CUT = re.compile(r" (?=\S)")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it can be printed, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class ByteLevelTokenizer:
    """Encodes and decodes by the text of a rank file: a token in base64 and its rank on each line."""

    def __init__(self, ranks: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        lines = map(str.split, filter(None, ranks.splitlines()))
        rank_of = {base64.b64decode(token): int(rank) for token, rank in lines}
        characters = dict(enumerate(byte_characters()))

        def spelled(token: bytes) -> str:
            return token.decode("latin-1").translate(characters)

        # Two neighbours merge if they make a token, whichever they are, the token of least rank first.
        merges = [
            (spelled(token[:cut]), spelled(token[cut:]))
            for token in sorted(rank_of, key=rank_of.get)
            for cut in range(1, len(token))
            if token[:cut] in rank_of and token[cut:] in rank_of
        ]
        vocabulary = {spelled(token): rank for token, rank in rank_of.items()}
        # A word that is a token as a whole is taken as such (ignore_merges).
        self.library = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
        self.library.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(WORDS), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        size = max(rank_of.values(), default=-1) + 1
        tokens = dict(zip(rank_of.values(), rank_of, strict=True))
        spelling = [tokens.get(k, b"") for k in range(size)]
        self.lengths = np.fromiter(map(len, spelling), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelling), np.uint8)
        self.known: dict[str, bytes] = {}  # int32 ids of pieces of text that follow a space

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        encodings = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", e.ids).tobytes() for e in encodings]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts (without nulls) in a row, and how many each text has."""
        cut = pc.split_pattern(texts, " ")
        wide = pc.match_substring_regex(texts, _WIDE).to_numpy(zero_copy_only=False)
        if wide.any():
            again = pa.array([_CUT.split(t) for t in texts.filter(pa.array(wide)).to_pylist()], cut.type)
            source = np.arange(len(texts))
            source[wide] = len(texts) + np.arange(wide.sum())
            cut = pa.concat_arrays([cut, again]).take(pa.array(source))
        pieces = cut.flatten().dictionary_encode()
        firsts = np.cumsum(counts := pc.list_value_length(cut).to_numpy()) - counts
        words, which = pieces.dictionary.to_pylist(), pieces.indices.to_numpy().astype(np.int64)
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [w for w in words if w not in self.known]
        heads = [words[k] for k in which[firsts]]
        encoded = self._library_ids([*[" " + w for w in new], *heads])
        self.known.update(zip(new, encoded))
        # No space precedes a text's first piece, so it has ids of its own.
        which[firsts] = len(words) + np.arange(len(heads))
        spelled = [*map(self.known.__getitem__, words), *encoded[len(new) :]]
        pool, lengths = np.frombuffer(b"".join(spelled), np.int32), np.fromiter(map(len, spelled), np.int64) // 4
        ids = _ranges(pool, (np.cumsum(lengths) - lengths)[which], lengths[which])
        return ids, np.add.reduceat(lengths[which], firsts) if len(firsts) else firsts

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of token ids."""
        return _ranges(self.spelling, self.starts[ids], self.lengths[ids]).tobytes()

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first character that each token of a text has a part in, and the one after the last."""
        bytes_of = np.frombuffer(self.decode(ids), np.uint8)
        character = np.cumsum(bytes_of & 0xC0 != 0x80) - 1  # of each byte; later bytes of one begin with the bits 10
        stops = np.cumsum(self.lengths[ids])
        return character[stops - self.lengths[ids]], character[stops - 1] + 1


def _ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def _loaded(ranks: str) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(ranks)


def _encoded(texts: pa.Array, ranks: str):
    """The token ids of each text; null texts count as empty."""
    tokenizer, texts = _loaded(ranks), pc.fill_null(texts, "")
    for some in range(0, len(texts), BATCH):
        ids, counts = tokenizer.encode(texts.slice(some, BATCH))
        yield from np.split(ids, np.cumsum(counts)[:-1])


def encode(text: Column, ranks: str) -> Column:
    """A struct of a text's token ids (ids) and the characters from ``starts`` to before ``stops`` they cover.

    ``ranks`` is the content of a rank file, which travels with the job. Strings that look like special
    tokens are ordinary text. Null texts count as empty.
    """

    @F.arrow_udf("ids array<int>, starts array<int>, stops array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        rows, tokenizer = [*_encoded(texts, ranks)], _loaded(ranks)
        spans = [tokenizer.spans(ids) for ids in rows]
        columns = (rows, [a for a, _ in spans], [b for _, b in spans])
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.list_(pa.int32())) for c in columns], ["ids", "starts", "stops"]
        )

    return encoded(text)


def decode(ids: Column, ranks: str) -> Column:
    """The text (string) of token ids; bytes that are no UTF-8, as at a torn character, become U+FFFD. Null for null."""

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        tokenizer = _loaded(ranks)
        rows = (None if a is None else tokenizer.decode(np.array(a, np.int64)) for a in arrays.to_pylist())
        return pa.array([None if r is None else r.decode("utf-8", "replace") for r in rows], pa.string())

    return decoded(ids)


def pack(text: Column, ranks: str) -> Column:
    """A struct of a text's tokens as training files store them (tokens: little-endian unsigned 32-bit
    integers), the bytes they decode to (decoded), and how many of them begin within a character (torn).
    """

    @F.arrow_udf("tokens binary, decoded binary, torn long")
    def packed(texts: pa.Array) -> pa.Array:
        tokenizer, tokens, decoded, torn = _loaded(ranks), [], [], []
        for ids in _encoded(texts, ranks):
            raw = tokenizer.decode(ids)
            begins = (np.cumsum(tokenizer.lengths[ids]) - tokenizer.lengths[ids])
            tokens.append(ids.astype("<u4").tobytes())
            decoded.append(raw)
            torn.append(int((np.frombuffer(raw, np.uint8)[begins] & 0xC0 == 0x80).sum()))
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.binary()), pa.array(decoded, pa.binary()), pa.array(torn, pa.int64())],
            ["tokens", "decoded", "torn"],
        )

    return packed(text)
