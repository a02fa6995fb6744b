"""Token ids of documents in files that a reader can open at any document.

A file holds one zstandard frame for each document, then a frame with the documents' ids
and lengths (an Arrow stream), then the seek table of the zstandard seekable format: a
skippable frame with the compressed size, the size and the checksum of every frame.  Any
zstandard program can unpack such a file, and a reader that wants some documents reads the
table and unpacks their frames alone.

Token ids are little-endian unsigned integers of 16 bits if the whole vocabulary fits
in them, else of 32.
"""

from __future__ import annotations

import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketbars.llm.pieces import Remembered, cut
from marketbars.llm.texts import chunks, text_bytes
from marketbars.session import new_table_path
from marketbars.sources.stored import store_table

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_CHECKED = 0x80  # descriptor bit: the table has checksums


class LibraryEncoder:
    """Encodes with the ``tokenizers`` library, each distinct piece of text once."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.size = tokenizer.get_vocab_size()
        self._model = tokenizer.model
        self._added = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self._written = {b: b for b in plain} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
        self._pieces = Remembered(self._encode)

    def _encode(self, pieces: list[bytes]) -> Iterator[bytes]:
        tokenize, written = self._model.tokenize, self._written
        for piece in pieces:
            if piece in self._added:
                yield array("I", [self._added[piece]]).tobytes()
            else:
                yield array("I", [t.id for t in tokenize(piece.decode("latin-1").translate(written))]).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts given as UTF-8 bytes and offsets, and the number of tokens of each text."""
        pieces = cut(data, offsets, tuple(self._added))
        return pieces.join(*self._pieces(pieces.distinct)) if pieces.distinct else (np.zeros(0, np.uint32), pieces.counts)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> LibraryEncoder:
    return LibraryEncoder(definition)


class ShardWriter:
    """Writes one file; ``add`` takes the documents in the order in which they will lie."""

    def __init__(self, path: str, width: int):
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self._out, self._dtype = system.open_output_stream(name, compression=None), np.dtype(f"<u{width}")
        self._pack = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
        self._table, self._ids, self._lengths = [], [], []

    def _frame(self, content: bytes) -> None:
        packed = self._pack(content)
        self._table.append(struct.pack("<III", len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self._out.write(packed)

    def add(self, doc_ids: pa.Array, tokens: Iterable[np.ndarray]) -> None:
        self._ids.append(doc_ids)
        for own in tokens:
            self._lengths.append(len(own))
            self._frame(own.astype(self._dtype).tobytes())

    def close(self) -> int:
        """Write the index and the seek table; returns the number of tokens in the file."""
        index = pa.table({"doc_id": pa.chunked_array(self._ids), "n_tokens": pa.array(self._lengths, pa.int64())})
        index = index.replace_schema_metadata({"width": str(self._dtype.itemsize)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as out:
            out.write_table(index)
        self._frame(sink.getvalue().to_pybytes())
        table = b"".join(self._table)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(self._table), _CHECKED, _SEEKABLE))
        self._out.close()
        return sum(self._lengths)


class ShardReader:
    """Opens one file; ``tokens(i)`` reads and unpacks the frame of its i-th document alone."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self._file.read_at(frames * 12, size - 9 - frames * 12)
        self._table = np.frombuffer(table, "<u4").reshape(-1, 3).astype(np.int64)
        self._starts = np.cumsum(self._table[:, 0]) - self._table[:, 0]
        self._unpack = zstandard.ZstdDecompressor().decompress
        self.index = pa.ipc.open_stream(self._frame(frames - 1)).read_all()
        self._dtype = np.dtype(f"<u{self.index.schema.metadata[b'width'].decode()}")

    def _frame(self, i: int) -> bytes:
        packed, size, check = self._table[i].tolist()
        content = self._unpack(self._file.read_at(packed, int(self._starts[i])), max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {i} is damaged")
        return content

    def tokens(self, i: int) -> np.ndarray:
        return np.frombuffer(self._frame(i), self._dtype).astype(np.uint32)


def write_tokens(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Encode ``text`` of every document and write the ids in ascending ``doc_id`` order.

    ``definition`` is the JSON text of a byte-level tokenizer; ``end_id`` follows each document.
    A null text counts as empty, a null doc_id comes first, rows with one doc_id lie side by
    side, and an empty table gives no files.  Other columns are ignored.

    Returns a stored table of the files: ``shard`` (their order), ``path``, ``start`` (tokens
    before the file) and ``n_tokens``.  A task that runs twice writes two files, of which the
    table names the one that was finished.
    """
    folder = new_table_path(docs.sparkSession, "tokens")

    def write(batches):
        encoder, out = _encoder(definition), None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in chunks(offsets):
                out = out or ShardWriter(path, 2 if max(encoder.size, end_id + 1) <= 1 << 16 else 4)
                tokens, counts = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                ends = np.cumsum(counts)
                tokens = np.insert(tokens, ends, end_id)
                out.add(batch.column("doc_id").slice(first, last - first), np.split(tokens, (ends + np.arange(1, len(ends) + 1))[:-1]))
        if out:
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_tokens": [out.close()]})

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files, _ = store_table(rows.mapInArrow(write, "shard long, path string, n_tokens long"), "token-files")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one short row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame, wanted: set | None = None) -> DataFrame:
    """Documents of the given files: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    With ``wanted``, a set of doc_ids, only the frames of these documents are unpacked.
    """
    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                shard = ShardReader(path)
                ids, lengths = shard.index["doc_id"].to_pylist(), shard.index["n_tokens"].to_numpy()
                starts = start + np.cumsum(lengths) - lengths
                chosen = [i for i, x in enumerate(ids) if wanted is None or x in wanted]
                for k in range(0, len(chosen), 500):
                    part = chosen[k : k + 500]
                    tokens = pa.array([shard.tokens(i).astype("<u4").tobytes() for i in part], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in part], pa.int64()), pa.array(starts[part]), pa.array(lengths[part]), tokens], names=["doc_id", "start", "n_tokens", "ids"])

    spread = files.select("shard", "path", "start").repartition(max(1, files.count()), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
