"""Alignment of two tokenizers against a plain version that encodes whole texts and compares all intervals."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketbars.llm import jobs
from marketbars.llm.alignment import align_documents

ODD = [
    None, "", " ", "s ", "  two  spaces ", "x<|endoftext|>y </s>", "▁a", "a ▁", "<0x41>", "\x00\t\n", "naïve 日本語 😀", "don't",
    "the same", "the same", "word " * 300, "a" * 2000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return jobs.tokenizer_definition(), file.read()


def plain(texts, definition, model):
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}

    def spans(tokens):
        at, out = 0, []
        for i, content in tokens:
            out.append((i, at, at + len(content)))
            at += len(content)
        return out, b"".join(content for _, content in tokens)

    found = []
    for text in texts:
        text = text or ""
        own_a, bytes_a = spans([(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids])
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        own_b, bytes_b = spans([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            own_a = own_b = []
        links = [(i, j) for i, s, e in own_a for j, t, f in own_b if s < f and t < e]
        cuts = sorted({e for *_, e in own_a} & {e for *_, e in own_b})
        written, start = [], 0
        for cut in cuts:
            written.append("|".join(",".join(str(i) for i, s, _ in own if start <= s < cut) for own in (own_a, own_b)))
            start = cut
        found.append((len(own_a), len(own_b), len(cuts), links, ";".join(written)))
    counts = Counter(link for *_, links, _ in found for link in links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (na, nb, ng, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(w.encode()).hexdigest() if w else "")
        for na, nb, ng, links, w in found
    ]


def aligned(docs, files):
    return {r[0]: tuple(r)[1:] for r in align_documents(docs, *files).collect()}


def test_equals_a_plain_version(spark, files):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choices("  \n\t'strelABab12!.éß中😀▁", k=draw.randint(0, 50))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    assert aligned(docs.repartition(5), files) == dict(enumerate(plain(texts, *files)))


def test_tables_without_tokens(spark, files):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "▁")], "doc_id long, text string")
    assert aligned(docs, files) == {i: (0, 0, 0, 0, 0, 0, "") for i in (1, 2, 3)}
    assert aligned(docs.limit(0), files) == {}


def test_repeated_rows_count_each_time(spark, files):
    docs = spark.createDataFrame([(1, "word"), (1, "word")], "doc_id long, text string")
    rows = align_documents(docs, *files).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
