"""Encoding, decoding and token files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketbars.llm import bpe, jobs, token_store
from marketbars.llm.texts import text_bytes

TEXTS = [
    None, "", " ", "  a  b\n\n c", "don't we'll 's 'sabc ''s it's!'re  'll", "x<|endoftext|>y  <|endoftext|>  z", " <|endof", "text|> a",
    "a\u00a0b\u3000 c\x1c d\x85e", "12 34½ ²x Ⅷ", "é 日本語 😀👍🏽 ok", "\t\tif x:\n\treturn  ", "a" * 3000, "ab " * 5000, "\x00 \x7f",
]


@pytest.fixture(scope="module")
def definition():
    return jobs.tokenizer_definition()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def random_texts(n: int) -> list[str]:
    draw = random.Random(3)
    letters = "   \n\t''strelvdmABab12!.\u00a0é中😀²"
    return ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(n)] + ["".join(draw.choices("abcdehilnorstu", k=draw.randint(1, 30))) for _ in range(n)]


def test_codec_equals_library(definition, library):
    texts = [t or "" for t in TEXTS] + random_texts(1500)
    codec = bpe.BytePairCodec(definition)
    tokens, counts = codec.encode(*text_bytes(pa.array(texts)))
    for text, own, theirs in zip(texts, np.split(tokens, np.cumsum(counts)[:-1]), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert own.tolist() == theirs.ids, text
        assert codec.decode(own).tobytes().decode("utf-8", "replace") == library.decode(theirs.ids, skip_special_tokens=False)


def test_encode_documents_keeps_other_columns(spark, definition):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    out = bpe.encode_documents(docs, definition).withColumn("again", bpe.decode_tokens(definition)("tokens")).collect()
    assert [(r.text or "") for r in out] == [r.again for r in out]
    assert bpe.encode_documents(docs.limit(0), definition).count() == 0


def test_token_files_hold_all_ids_in_order(spark, definition, library):
    texts = TEXTS + random_texts(50)
    docs = spark.createDataFrame([(len(texts) - i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    files = token_store.write_tokens(docs, definition, 2)
    found = {r.doc_id: r for r in token_store.read_tokens(files).collect()}
    start = 0
    for doc_id, text in sorted((len(texts) - i, t) for i, t in enumerate(texts)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[doc_id].start, found[doc_id].n_tokens, bytes(found[doc_id].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    some = token_store.read_tokens(files, {3, 5}).collect()
    assert {r.doc_id for r in some} == {3, 5} and all(r.ids == found[r.doc_id].ids for r in some)


def test_damaged_frame_is_noticed(tmp_path):
    path = str(tmp_path / "x.zst")
    writer = token_store.ShardWriter(path, 4)
    writer.add(pa.array([1, 2]), [np.arange(70000, 70500), np.arange(0)])
    assert writer.close() == 500
    assert token_store.ShardReader(path).tokens(0).tolist() == [*range(70000, 70500)]
    content = bytearray(open(path, "rb").read())
    content[200] ^= 255
    open(path, "wb").write(content)
    with pytest.raises(Exception):
        token_store.ShardReader(path).tokens(0)


def test_empty_table_gives_no_files(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_store.read_tokens(token_store.write_tokens(docs, definition, 2)).count() == 0


def test_job_over_odd_documents(spark, odd_dir, library):
    rows = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}
    for r in jobs.token_files(spark, odd_dir).where("doc_id % 50 = 0").collect():
        assert r.ids_crc32 == zlib.crc32(np.array([*library.encode(rows[r.doc_id], add_special_tokens=False).ids, 2], "<u4").tobytes())
