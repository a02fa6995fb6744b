"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers split ``" " + text``.  Their tokens are intervals of its bytes.  Sorted together by
start, a group of them ends where the next start reaches the largest end so far; there both
tokenizers have a token boundary.  Within a group, two tokens are linked if they overlap.

A corpus-wide count of each linked pair of ids then tells usual links from chance ones.  A *block* is
a megabyte of texts with one list of its distinct pairs; only these lists meet the counts, not
every link, so frequent pairs make no hot keys.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketbars.llm.pieces import Pieces, Remembered, cut, distinct_pieces
from marketbars.llm.texts import chunks, text_bytes
from marketbars.sources.stored import store_table


BLOCK_BYTES = 1 << 20  # of texts aligned at once


class _Side:
    """One tokenizer: cuts texts into pieces, encodes each distinct piece, and knows every token's bytes."""

    def __init__(self, content: list[bytes]):
        self.lengths = np.array([len(c) for c in content])
        self._content = content
        self._remembered = Remembered(self._checked, 150_000)
        self.written = {end: np.array([b"%d%s" % (i, end) for i in range(len(content))], object) for end in (b",", b"|", b";")}

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> Pieces:
        raise NotImplementedError

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        raise NotImplementedError

    def _checked(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The tokens of each piece; none if their bytes are not those of the piece."""
        for piece, ids in zip(pieces, self._encode(pieces), strict=True):
            same = b"".join([self._content[i] for i in ids]) == piece
            yield array("I", ids if same else []).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens, the number of tokens of each text, and whether each text's tokens give its bytes."""
        pieces = self._cut(data, offsets)
        values, lengths = self._remembered(pieces.distinct)
        text = np.repeat(np.arange(len(pieces.counts)), pieces.counts)
        lost = np.bincount(text, lengths[pieces.places] == 0, len(pieces.counts)) > 0
        return *pieces.join(values, lengths), ~lost


class ByteLevelSide(_Side):
    """A byte-level BPE tokenizer of the ``tokenizers`` library, from its JSON text; special strings are plain text."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self._written_as = {b: b for b in plain} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
        byte_of = {c: b for b, c in self._written_as.items()}
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self._model = tokenizer.model
        super().__init__([bytes(byte_of.get(ord(c), 0) for c in name) for name in names])

    def _cut(self, data, offsets):
        return cut(data, offsets)

    def _encode(self, pieces):
        return [[t.id for t in self._model.tokenize(p.decode("latin-1").translate(self._written_as))] for p in pieces]


class SentencePieceSide(_Side):
    """A ``sentencepiece`` model, from its file's content, that puts a space before each text.

    No piece of its vocabulary goes on after a space that follows another character, so a text can
    be cut before each run of spaces.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(" " in name.replace("▁", " ").lstrip(" ") for name in names):
            raise ValueError("this vocabulary has pieces that reach over a space")
        content = [name.replace("▁", " ").encode() for name in names]
        for i, name in enumerate(names):
            if self._model.is_byte(i):
                content[i] = bytes([int(name[1:-1], 16)])
        self._space = self._model.piece_to_id("▁")
        super().__init__(content)

    def _cut(self, data, offsets):
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return distinct_pieces(data, offsets, np.flatnonzero(begins))

    def _encode(self, pieces):
        found = self._model.encode([p[1:].decode() for p in pieces], num_threads=1)
        return [ids or [self._space] for ids in found]  # the model gives an empty text no space


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> tuple[_Side, _Side]:
    return ByteLevelSide(definition), SentencePieceSide(model)


def _own(tokens: np.ndarray, counts: np.ndarray, whole: np.ndarray, side: _Side):
    """Tokens of the texts to align, their ends in the bytes of these, and their number in every text."""
    tokens, counts = tokens[np.repeat(whole, counts)], np.where(whole, counts, 0)
    return tokens, np.cumsum(side.lengths[tokens]), counts


def align(data: np.ndarray, offsets: np.ndarray, a: _Side, b: _Side) -> dict[str, np.ndarray | list]:
    """Align texts given as UTF-8 bytes and offsets, each with a space before it.

    For every text: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3`` (None for a text without tokens).  ``pairs`` holds the linked ids of all texts in order, as ``a * 2**32 + b``.
    """
    tokens_a, count_a, whole_a = a.encode(data, offsets)
    tokens_b, count_b, whole_b = b.encode(data, offsets)
    whole = whole_a & whole_b
    tokens_a, end_a, count_a = _own(tokens_a, count_a, whole, a)
    tokens_b, end_b, count_b = _own(tokens_b, count_b, whole, b)
    start_a, start_b = end_a - a.lengths[tokens_a], end_b - b.lengths[tokens_b]

    starts, ends = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((ends, starts))
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= np.maximum.accumulate(ends[order])[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    group_a, group_b = group[: len(tokens_a)], group[len(tokens_a) :]

    # Groups in writing: tokens of A, then of B, group by group.
    last_a, last_b = np.append(group_a[1:] != group_a[:-1], True), np.append(group_b[1:] != group_b[:-1], True)
    written = np.empty(len(order), object)
    if len(order):
        written[np.arange(len(tokens_a)) + np.searchsorted(group_b, group_a)] = np.where(last_a, a.written[b"|"][tokens_a], a.written[b","][tokens_a])
        written[np.arange(len(tokens_b)) + np.searchsorted(group_a, group_b, "right")] = np.where(last_b, b.written[b";"][tokens_b], b.written[b","][tokens_b])
    bounds = np.append(0, np.cumsum(count_a + count_b))
    groups = [b"".join(written[i:j].tolist())[:-1] if i < j else None for i, j in zip(bounds, bounds[1:], strict=False)]

    first = np.searchsorted(end_b, start_a, "right")
    links = np.searchsorted(start_b, end_a) - first
    before = np.cumsum(links) - links
    linked_b = tokens_b[np.repeat(first - before, links) + np.arange(links.sum())]
    ends_in = np.append(0, np.cumsum(count_a))
    return {
        "n_a": count_a,
        "n_b": count_b,
        "n_groups": np.diff(np.append(0, np.cumsum(last_a))[ends_in]) if len(tokens_a) else count_a,
        "n_links": np.diff(np.append(0, np.cumsum(links))[ends_in]),
        "groups": groups,
        "pairs": np.repeat(tokens_a.astype(np.int64) << 32, links) | linked_b.astype(np.int64),
    }


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK = {
    "block": "long",
    "doc_id": "array<long>",
    **dict.fromkeys(_COUNTS, "array<long>"),
    "groups_sha256": "array<string>",
    "links": "binary",
    "pairs": "array<long>",
    "times": "array<long>",
}
_ALIGNED = ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"]


def _list(values) -> pa.Array:
    """One row that holds all values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def aligned_blocks(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align all texts, one row per block; ``links`` holds the place of each link's pair in ``pairs``, most frequent first."""

    def run(batches):
        sides = _sides(definition, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_bytes(batch["spaced"])
            for first, last in chunks(offsets, BLOCK_BYTES):
                found = align(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], *sides)
                pairs, links, times = np.unique(found["pairs"], return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")
                place = np.empty(len(order), np.uint32)
                place[order] = np.arange(len(order), dtype=np.uint32)
                columns = [pa.array([block]), _list(batch["doc_id"].slice(first, last - first))]
                columns += [_list(found[name]) for name in _COUNTS]
                columns += [_list(pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in found["groups"]], pa.string()))]
                columns += [pa.array([pa.compress(place[links].tobytes(), "zstd", asbytes=True)], pa.binary()), _list(pairs[order]), _list(times[order])]
                yield pa.RecordBatch.from_arrays(columns, names=list(_BLOCK))
                block += 1

    text = F.col("text")
    spaced = F.when(text != "", F.concat(F.lit(" "), text)).alias("spaced")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), spaced).mapInArrow(run, ", ".join(f"{c} {t}" for c, t in _BLOCK.items()))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Each linked ``pair`` of ids with its ``count`` in all texts, and whether no pair with the same second id has more."""
    pairs = blocks.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return pairs.withColumn("best", F.col("count") == highest)


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    ``definition`` is the JSON text of a byte-level BPE tokenizer (A), ``model`` the content of a
    sentencepiece file (B).  Per row of ``docs`` (doc_id, text; other columns are left out): ``n_a``
    and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent
    of its B id in all texts, ties included), ``count_sum`` (the pairs' counts over all links) and
    ``groups_sha256``.  Null and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens: zeros and an empty string.  Repeated rows count each time; very long texts
    are aligned whole, in memory of about a hundred times their size; an empty table gives no rows.
    """
    blocks, _ = store_table(aligned_blocks(docs, definition, model), "aligned-texts")
    counted = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(pair_counts(blocks), "pair")
    in_order = F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known")
    known = counted.groupBy("block").agg(in_order).select(F.col("block"), F.col("known.count").alias("counts"), F.col("known.best").alias("best"))

    def sums(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch[name][row] for name in batch.schema.names}
                ends = np.cumsum(own["n_links"].values.to_numpy())
                links = np.frombuffer(pa.decompress(own["links"].as_buffer(), int(ends[-1]) * 4, "zstd"), np.uint32)
                totals = {}
                for name, known in (("n_best", "best"), ("count_sum", "counts")):
                    values = own[known].values.to_numpy(zero_copy_only=False) if own[known].is_valid else np.zeros(0)
                    running = np.append(0, np.cumsum(values.astype(np.int64)[links]))
                    totals[name] = pa.array(np.diff(running[ends], prepend=0))
                yield pa.RecordBatch.from_pydict(totals | {name: own[name].values for name in ("doc_id", *_COUNTS, "groups_sha256")}).select(_ALIGNED)

    joined = blocks.drop("pairs", "times").join(known, "block", "left")
    return joined.mapInArrow(sums, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in _ALIGNED))
