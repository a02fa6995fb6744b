"""Exact byte-pair encoding in linear time, without replaying the merges, and decoding by table.

The encoder walks along a piece taking the longest vocabulary entry at each place
(Aho-Corasick).  A sequence of tokens is what the merges would give exactly if every two
neighbours are compatible, that is, if encoding their joined text gives the two again.
Where the next token does not fit its neighbour, a shorter one is tried, and where none
fits, the walk steps back and shortens the token before.

The decoder holds the bytes of all tokens in one array with an offset for each.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.pieces import Remembered, cut
from marketbars.llm.texts import CHUNK_BYTES, chunks, text_bytes

_BREAK = chr(256)  # no token holds it
_REMEMBERED = 1_000_000  # checked pairs of tokens that each worker keeps to save time


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encode and decode with the vocabulary and merges of a byte-level BPE tokenizer file (JSON text)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        vocabulary = model["model"]["vocab"]
        to_byte = _byte_of_char()
        size = max(*vocabulary.values(), *added.values()) + 1
        self.content = [b""] * size
        for token, i in vocabulary.items():
            self.content[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        self.special = {text.encode(): i for text, i in added.items()}
        for text, i in self.special.items():
            self.content[i] = text
        lengths = np.array([len(b) for b in self.content])
        self.offsets = np.append(0, np.cumsum(lengths))
        self.bytes = np.frombuffer(b"".join(self.content), np.uint8)

        # Tokens by the order of their merges: single bytes come first and have no parts.
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        self.made = {}
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        for order, (a, b) in enumerate(pairs):
            i, j, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.made[(i, j)] = order
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = order, i, j
        keys = np.array([i * size + j for i, j in self.made], np.int64)
        order = np.argsort(keys)
        self._keys, self._orders, self._size = keys[order], np.fromiter(self.made.values(), np.int64)[order], size

        self._finder = ahocorasick.Automaton()
        self._ids: dict[str, int] = {}
        for i in vocabulary.values():
            text = self.content[i].decode("latin-1")
            if text and text.encode("latin-1") not in self.special and (len(text) == 1 or self.rank[i] >= 0):
                self._ids[text] = i
                self._finder.add_word(text, i)
        self._finder.make_automaton()
        self._longest = max(map(len, self._ids))
        #: The longest token that a token begins with, itself excepted; -1 for none.
        self._shorter = [-1] * size
        for text, i in self._ids.items():
            self._shorter[i] = self._longest_at(text, 0, len(text) - 1)
        self.encode_pieces = Remembered(self._encode_pieces)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._ranks, self._lefts, self._rights = self.rank.tolist(), self.left.tolist(), self.right.tolist()
        self._sizes = lengths.tolist()

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two tokens stay apart when their joined text is encoded.

        Undo the later of the two last merges, step by step, and look at the tokens that
        then touch: the two merge across the seam if these do so before that undone merge.
        """
        left, right = left.astype(np.int64), right.astype(np.int64)
        apart = np.ones(len(left), bool)
        live = np.arange(len(left))
        limit = np.full(len(left), np.iinfo(np.int64).max)
        while len(live):
            a, b = left[live], right[live]
            key = a * self._size + b
            spot = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            order = np.where(self._keys[spot] == key, self._orders[spot], np.iinfo(np.int64).max)
            # An equal order is a merge further left in the text for a right token, and so comes later there.
            joins = order < limit[live]
            apart[live[joins]] = False
            ra, rb = self.rank[a], self.rank[b]
            undo_left = ra > rb
            left[live] = np.where(undo_left, self.right[a], a)
            right[live] = np.where(undo_left, b, self.left[b])
            limit[live] = np.where(undo_left, ra, rb + 1)
            live = live[~joins & (np.maximum(ra, rb) >= 0)]
        return apart

    def _fits(self, left: int, right: int) -> bool:
        """``compatible`` for one pair, remembered."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= _REMEMBERED:
                self._pairs.clear()
            a, b, limit, known = left, right, len(self.made), True
            while known:
                if self.made.get((a, b), limit) < limit:
                    known = False
                ra, rb = self._ranks[a], self._ranks[b]
                if ra < 0 and rb < 0:
                    break
                if ra > rb:
                    a, limit = self._rights[a], ra
                else:
                    b, limit = self._lefts[b], rb + 1
            self._pairs[left, right] = known
        return known

    def _longest_at(self, text: str, at: int, most: int) -> int:
        get = self._ids.get
        for end in range(min(at + most, len(text)), at, -1):
            if (found := get(text[at:end])) is not None:
                return found
        return -1

    def _walk(self, text: str) -> list[int]:
        """Tokens of one piece, stepping back where the longest match does not fit."""
        out: list[int] = []
        sizes, shorter, pairs = self._sizes, self._shorter, self._pairs
        at, dead, n = 0, set(), len(text)
        token = self._longest_at(text, 0, self._longest)
        while True:
            while token >= 0:
                end = at + sizes[token]
                if end not in dead:
                    if not out:
                        break
                    fits = pairs.get((out[-1], token))
                    if self._fits(out[-1], token) if fits is None else fits:
                        break
                token = shorter[token]
            if token < 0:
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
                token = shorter[token]
                continue
            out.append(token)
            if end == n:
                return out
            at = end
            token = self._longest_at(text, at, self._longest)

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The tokens of each piece: longest matches where all neighbours fit, else those of the walk."""
        text = _BREAK.join(p.decode("latin-1") for p in pieces)
        found = np.fromiter((end << 24 | i for end, i in self._finder.iter_long(text)), np.int64)
        tokens, ends = found & 0xFFFFFF, found >> 24
        owner = np.searchsorted(np.cumsum([len(p) + 1 for p in pieces]), ends, "right")
        near = np.flatnonzero(owner[1:] == owner[:-1])
        bad = np.zeros(len(pieces), bool)
        bad[owner[near[~self.compatible(tokens[near], tokens[near + 1])]]] = True
        bounds = np.searchsorted(owner, np.arange(len(pieces) + 1))
        packed = tokens.astype(np.uint32).tobytes()
        for piece, again, first, last in zip(pieces, bad.tolist(), (bounds[:-1] * 4).tolist(), (bounds[1:] * 4).tolist(), strict=True):
            if piece in self.special:
                own = array("I", [self.special[piece]]).tobytes()
            else:
                own = array("I", self._walk(piece.decode("latin-1"))).tobytes() if again else packed[first:last]
            yield own

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts given as UTF-8 bytes and offsets, and the number of tokens of each text."""
        pieces = cut(data, offsets, tuple(self.special))
        if not pieces.distinct:
            return np.zeros(0, np.uint32), pieces.counts
        tokens, lengths = self.encode_pieces(pieces.distinct)
        return pieces.join(tokens, lengths)

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of tokens."""
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + np.uint32(1)] - starts
        before = np.cumsum(lengths) - lengths
        return self.bytes[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """The codec for a tokenizer file's text, built once in each worker."""
    return BytePairCodec(definition)


def encode_documents(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``tokens array<int>``, the tokens of ``text``; null texts have none.

    Other columns stay as they are; a column named ``tokens`` is replaced.
    """
    kept = docs.drop("tokens")
    schema = kept.withColumn("tokens", F.lit(None).cast("array<int>")).schema

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            for first, last in chunks(offsets):
                own = offsets[first : last + 1] - offsets[first]
                tokens, counts = codec(definition).encode(data[offsets[first] : offsets[last]], own)
                bounds = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(tokens.astype(np.int32)))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "tokens"])

    return kept.mapInArrow(run, schema)


def decode_tokens(definition: str):
    """A column function from ``array<int>`` tokens to text; invalid UTF-8 becomes U+FFFD, null stays null."""

    @F.pandas_udf("string")
    def decoded(tokens: pd.Series) -> pd.Series:
        own = codec(definition)
        return tokens.map(lambda t: None if t is None else own.decode(np.asarray(t, np.uint32)).tobytes().decode("utf-8", "replace"))

    return decoded
