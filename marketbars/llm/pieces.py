"""Cut texts into the pieces that a byte-level tokenizer encodes one by one.

The cut is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
found for all texts of a block at once from the class of each character.  Every piece
is then encoded once per block, however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from marketbars.llm.texts import text_bytes

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    out = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            out[found.start() : found.end()] = kind
    return out


class Remembered:
    """Tokens of pieces, each encoded once while it is remembered.

    ``encode`` gives the tokens of each new piece as native unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], most: int = 250_000):
        self._encode, self._most, self._known = encode, most, {}

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces one after the other, and the number of tokens of each."""
        if len(self._known) > self._most:
            self._known.clear()
        if fresh := [p for p in pieces if p not in self._known]:
            self._known.update(zip(fresh, self._encode(fresh), strict=True))
        own = [self._known[p] for p in pieces]
        return np.frombuffer(b"".join(own), np.uint32), np.fromiter(map(len, own), np.int64, len(own)) // 4


@dataclass
class Pieces:
    """Pieces of a block of texts: the distinct ones, which one stands at each place, and how many each text has."""

    distinct: list[bytes]
    places: np.ndarray
    counts: np.ndarray

    def join(self, values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put each piece's run of ``values`` at all its places; also the number of values in each text."""
        starts = np.cumsum(lengths) - lengths
        own = lengths[self.places]
        before = np.cumsum(own) - own
        out = values[np.repeat(starts[self.places] - before, own) + np.arange(own.sum())]
        bounds = np.append(before, own.sum())[np.append(0, np.cumsum(self.counts))]
        return out, np.diff(bounds)


def cut(data: np.ndarray, offsets: np.ndarray, special: tuple[bytes, ...] = ()) -> Pieces:
    """The pieces of texts given as UTF-8 bytes and offsets; an occurrence of a ``special`` string is one piece."""
    raw = data.tobytes()
    code = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # where each character begins
    n = len(code)
    kind = np.append(_classes()[code], np.zeros(3, np.uint8))
    code = np.append(code, np.zeros(3, np.uint32))
    edge = np.zeros(n + 3, bool)  # characters before which no piece reaches
    edge[np.searchsorted(at, offsets)] = True
    edge[n:] = True
    fixed = []
    if special:
        for found in re.finditer(b"|".join(map(re.escape, sorted(special, key=len, reverse=True))), raw):
            if np.searchsorted(offsets, found.start(), "right") == np.searchsorted(offsets, found.end() - 1, "right"):
                fixed.append(np.searchsorted(at, found.span()))
                edge[fixed[-1]] = True
    begin = edge.copy()
    begin[1:] |= kind[1:] != kind[:-1]
    # The last of several spaces before a word stands alone, or with the word if it is U+0020.
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~edge[1:])
    begin[last] = True
    begin[last[code[last] == 0x20] + 1] = False
    marks = np.flatnonzero((code[:n] == ord("'")) & begin[:n])
    for ending in _ENDINGS:
        fits = np.ones(len(marks), bool)
        for i, letter in enumerate(ending, 1):
            fits &= (code[marks + i] == ord(letter)) & ~edge[marks + i]
        begin[marks[fits] + 1] = False
        begin[marks[fits] + 1 + len(ending)] = True
    for first, end in fixed:
        begin[first + 1 : end] = False
    return distinct_pieces(data, offsets, at[begin[:n]])


def distinct_pieces(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> Pieces:
    """The pieces of texts that begin at ``starts``; every text that is not empty begins one."""
    bounds = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    bounds, found = text_bytes(words.dictionary)[::-1]
    found, bounds = found.tobytes(), bounds.tolist()
    distinct = [found[i:j] for i, j in zip(bounds, bounds[1:], strict=False)]
    return Pieces(distinct, words.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets)))
