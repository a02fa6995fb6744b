"""Words of Arrow text columns as 64-bit hashes, computed without a Python loop over words.

A word is a run of bytes other than space and U+0009 to U+000D; A to Z count as a to z.
Null texts count as empty.  Two different words share a hash with a chance near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that a task works on at once.
CHUNK_BYTES = 4 << 20
#: Bytes of text hashed at once; the arrays below take about forty bytes for each.
HASHED_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 4, so that swapped bytes change the hash
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
#: Bytes between words: white space, or everything in ASCII but letters and digits.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=2)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and the offset of each text in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to ``most`` bytes, or a single longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the number of words in each text."""
    inside = np.append(~between[data], False)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[heads] = inside[heads]
    starts = np.flatnonzero(opens)
    closes = ~inside
    closes[heads] = True
    closes[-1] = True
    ends = np.flatnonzero(closes[1:] & inside[:-1]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(column: pa.Array | pa.ChunkedArray, between: np.ndarray = SPACE, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and the number of words in each text.

    ``between`` tells which bytes part words; of words with more than ``longest`` bytes, only so many count.
    """
    data, offsets = text_bytes(column)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in chunks(offsets, HASHED_BYTES):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        starts, ends, n = word_bounds(part, own, between)
        if longest:
            ends = np.minimum(ends, starts + longest)
        bits = max(20, int(len(part)).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * _powers(bits, _BASE)[: len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _powers(bits, _INVERSE)[starts]))
        counts.append(n)
    return np.concatenate(hashes), np.concatenate(counts)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, up to the last position that has so many."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(_BASE) + words[i : i + n])
    return out
