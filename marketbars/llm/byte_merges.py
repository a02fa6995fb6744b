"""Byte-level BPE by a fold of Spark functions over the distinct words of a corpus.

While a word is encoded, each token is one character of a string: that of its id plus 1.  A word
starts as one character for each byte; every step of the fold finds the neighbours whose joined bytes
have the lowest rank and replaces them by one character.

The ranks of neighbours are a constant of the plan.  As Spark looks through a map key by key, the
constant is an array of small maps, and a checksum of the key says which one to look in.

Texts are cut into words before the fold and put together from the words' tokens after it, in the
same tasks, so that each task folds a word once, however often it occurs, and no text is shuffled.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.pieces import Pieces, cut
from marketbars.llm.texts import chunks, text_bytes

_KEPT = 1_000_000  # distinct words that a task numbers before it starts anew


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file whose lines hold a token in base64 and its rank, which is its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _character(token: int) -> str:
    return chr(token + 1 if token < 0xD7FF else token + 0x801)  # leaves out the surrogates


def _lookup(entries: Mapping[str, str]) -> Callable[[Column], Column]:
    """A constant map from strings to strings as a column function; null for a key that it lacks."""
    size = 1 << max(1, len(entries)).bit_length()
    parts: list[dict[str, str]] = [{} for _ in range(size)]
    for key, value in entries.items():
        parts[zlib.crc32(key.encode()) % size][key] = value
    constant = F.from_json(F.lit(json.dumps(parts, ensure_ascii=False)), "array<map<string,string>>")
    return lambda key: F.try_element_at(F.get(constant, (F.crc32(key.cast("binary")) % size).cast("int")), key)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


class ByteMerges:
    """Column functions that encode and decode by the given ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        joined = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    joined[_character(left) + _character(right)] = _character(rank)
        self._joined = _lookup(joined)
        self._bytes = "".join(map(chr, range(256))), "".join(_character(ranks[bytes([b])]) for b in range(256))
        content = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            content[rank] = token.decode("latin-1")
        self._content = F.from_json(F.lit(json.dumps(content)), "array<string>")

    def fold(self, word: Column) -> Column:
        """The tokens of one word, by merging neighbours in the order of their ranks."""

        def merged(tokens: Column, pairs: Column, found: Column) -> Column:
            # Characters sort like ids, so the least one is the lowest rank; its first place is the leftmost.
            best = F.array_min(found)
            pair = F.element_at(pairs, F.array_position(found, best).cast("int"))
            return F.when(best.isNotNull(), F.struct(F.replace(tokens, pair, best).alias("tokens"), F.lit(False).alias("done"))).otherwise(
                F.struct(tokens.alias("tokens"), F.lit(True).alias("done"))
            )

        def step(state: Column, _: Column) -> Column:
            tokens = state["tokens"]
            pairs = _let(F.split(tokens, ""), lambda own: F.zip_with(own, F.slice(own, 2, F.size(own)), lambda a, b: F.concat(a, b)))
            further = _let(pairs, lambda p: _let(F.transform(p, self._joined), lambda found: merged(tokens, p, found)))
            return F.when(state["done"] | (F.length(tokens) < 2), state).otherwise(further)

        start = F.translate(F.decode(word.cast("binary"), "ISO-8859-1"), *self._bytes)
        state = F.struct(start.alias("tokens"), F.lit(False).alias("done"))
        return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), state, step)["tokens"]

    def decoded(self, ids: Column) -> Column:
        """The bytes of ``array<int>`` ids."""
        return F.encode(F.array_join(F.transform(ids, lambda i: F.get(self._content, i)), ""), "ISO-8859-1")


def _codes(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of strings of tokens, and the number of ids of each."""
    joined = "".join(tokens.to_pylist()).encode("utf-32-le")
    codes = np.frombuffer(joined, np.uint32).astype(np.int32)
    return np.where(codes < 0xD800, codes - 1, codes - 0x801), pc.utf8_length(tokens).to_numpy()


def _cut_texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The documents of each megabyte of text, and their words."""
    data, offsets = text_bytes(batch["text"])
    for first, last in chunks(offsets, 1 << 20):
        yield batch["doc_id"].slice(first, last - first), cut(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])


def _row(values, kind: pa.DataType) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def frequent_words(docs: DataFrame, codec: ByteMerges, most: int, one_of: int) -> tuple[pa.Array, pa.Array]:
    """The ``most`` frequent words in one of ``one_of`` documents, with their tokens as strings."""

    def count(batches):
        for batch in batches:
            for _, pieces in _cut_texts(batch):
                times = np.bincount(pieces.places, minlength=len(pieces.distinct))
                yield pa.RecordBatch.from_arrays([pa.array(pieces.distinct, pa.binary()), pa.array(times, pa.int64())], names=["word", "times"])

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_of)) == 0).select("doc_id", "text").mapInArrow(count, "word binary, times long")
    words = some.where(F.octet_length("word") <= 40).groupBy("word").agg(F.sum("times").alias("times"))
    words = words.orderBy(F.desc("times"), "word").limit(most).select("word")
    # The limit leaves all words in one task; the fold is the work.
    found = words.repartition("word").select("word", codec.fold(F.col("word")).alias("tokens")).toArrow().combine_chunks()
    return found["word"].combine_chunks(), found["tokens"].combine_chunks()


def encode_texts(docs: DataFrame, codec: ByteMerges, remembered: int = 300_000, one_of: int = 16) -> DataFrame:
    """(doc_id, ``tokens array<int>``): the tokens of every whole ``text``, encoded word by word.

    Special strings are plain text.  A null or empty text has no tokens; repeated rows are encoded
    each; no rows give none.

    The ``remembered`` most frequent words of one in ``one_of`` documents are folded first and sent to
    all tasks, at most 40 bytes each.  A task folds every other word of its texts.  Both give the same
    tokens, so these two numbers change only the time that it takes.  A word of many thousand bytes
    takes time by its length times the number of different merges in it.
    """
    send = docs.sparkSession.sparkContext.broadcast
    known, known_tokens = (send(a.to_pylist()) for a in frequent_words(docs, codec, remembered, one_of))

    def numbered(batches):
        numbers: dict[bytes, int] = {}
        for batch in batches:
            for doc_ids, pieces in _cut_texts(batch):
                anew = not numbers or len(numbers) > _KEPT
                if anew:
                    numbers = {word: i for i, word in enumerate(known.value)}
                fresh = [word for word in pieces.distinct if word not in numbers]
                numbers.update(zip(fresh, range(len(numbers), len(numbers) + len(fresh)), strict=True))
                own = np.fromiter(map(numbers.__getitem__, pieces.distinct), np.int32, len(pieces.distinct))
                columns = [_row(doc_ids, pa.int64()), _row(pieces.counts, pa.int64()), _row(own[pieces.places], pa.int32()), _row(fresh, pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([anew])], names=["doc_id", "counts", "places", "words", "anew"])

    def joined(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, counts, places, words = (batch[name][row].values for name in ("doc_id", "counts", "places", "words"))
                if batch["anew"][row].as_py():
                    ids, lengths = _codes(pa.array(known_tokens.value, pa.string()))
                more, more_lengths = _codes(words)
                ids, lengths = np.append(ids, more), np.append(lengths, more_lengths)
                tokens, sizes = Pieces([], places.to_numpy(), counts.to_numpy()).join(ids, lengths)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(tokens, pa.int32()))
                yield pa.RecordBatch.from_arrays([doc_ids, lists], names=["doc_id", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.mapInArrow(numbered, "doc_id array<long>, counts array<long>, places array<int>, words array<binary>, anew boolean")
    folded = rows.withColumn("words", F.transform("words", codec.fold))
    return folded.mapInArrow(joined, "doc_id long, tokens array<int>")
