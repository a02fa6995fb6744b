"""Encoding by ranks against the tiktoken library, and exact round trips."""

import hashlib
import os
import random

import pytest
import tiktoken

from marketbars.llm import jobs
from marketbars.llm.byte_merges import ByteMerges, encode_texts, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "<|endoftext|>", "a" * 3000, " \n\t  x　\x85", "naïve 日本語 😀👍🏽", "we'll 's 'sabc", "the same", "the same", "word " * 3000, "\x00"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library_and_decodes_to_the_text(spark, ranks, library):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("   \n\t''strelvdmABab12!. é中😀²", k=draw.randint(0, 40))) for _ in range(500)]
    texts += ["".join(draw.choices("abcdehilnorstu", k=draw.randint(1, 40))) for _ in range(500)]
    # Made-up long key: one word of 4,000 random letters.
    texts.append("".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=4000)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tokens string").repartition(4)
    codec = ByteMerges(ranks)
    for remembered in (0, 300):
        encoded = encode_texts(docs, codec, remembered, 2)
        got = {r.doc_id: r for r in encoded.withColumn("back", codec.decoded(encoded.tokens)).collect()}
        for i, text in enumerate(texts):
            assert list(got[i].tokens) == library.encode_ordinary(text or ""), text
            assert bytes(got[i].back) == (text or "").encode()


def test_every_word_that_is_a_token_is_found_by_merges(spark, ranks, library):
    words = [t.decode() for t in random.Random(1).sample(sorted(ranks), 3000) if t.decode("utf-8", "ignore").encode() == t]
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    rows = rows.select("word", ByteMerges(ranks).fold(rows.word.cast("binary")).alias("tokens")).collect()
    assert [r.word for r in rows if len(r.tokens) != 1] == []


def test_no_rows(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, ByteMerges(ranks)).count() == 0


def test_job_over_odd_documents(spark, odd_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}
    rows = jobs.byte_merge_round_trip(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        want = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *want)
