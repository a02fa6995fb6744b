"""Corpus jobs over the tables of a folder; each takes (spark, folder) and returns a DataFrame.

Texts and vectors are read from ``documents``, ``labels`` and ``embeddings`` there.  Jobs that
use a tokenizer take the path of its JSON file, by default ``byte_bpe_50k.json`` in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import alignment, bpe, byte_merges, filter_audit, inner_products, language_model, mixture, near_duplicates, personal_data, secret_scan, spans, token_store, toxicity, vantage_tree
from marketbars.sources.stored import store_table

END_ID = 2
TOXIC = 0.7  # least score of a text that counts as toxic
NEIGHBOURS = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer's JSON file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def fold(of: int) -> Column:
    """The remainder by ``of`` of the CRC-32 of doc_id as text; null for a null doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by word counts and by a bigram model.

    Both learn from the documents outside fold 2 of 7 (``fold``), the held-out ones.
    """
    docs = table(spark, folder, "documents")
    scores = language_model.score_documents(docs, F.coalesce(fold(7), F.lit(0)) != 2)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into seekable token files, read these back and describe each document.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is the CRC-32 of its ids
    as little-endian 32-bit integers; both include the end id 2 that follows every document.
    """
    files = token_store.write_tokens(table(spark, folder, "documents"), tokenizer_definition(tokenizer), END_ID)
    return token_store.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document.

    Sources weigh 5, 2, 1 in turn and give at most twice their size.
    """
    rows, n = store_table(mixture.measured(table(spark, folder, "documents")).select("doc_id", "source", "size", "key"), "mixture-sizes")
    drawn = mixture.draw(rows, mixture.mixing_plan(rows, n))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again; number of tokens, and digests of the ids and of the decoded text."""
    definition = tokenizer_definition(tokenizer)

    def digest(batches):
        codec = bpe.codec(definition)
        for batch in batches:
            rows = [np.asarray(t.values, np.uint32) for t in batch["tokens"]]
            texts = [codec.decode(t).tobytes().decode("utf-8", "replace").encode() for t in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, rows), pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in rows]), pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    encoded = bpe.encode_documents(table(spark, folder, "documents").select("doc_id", "text"), definition).drop("text")
    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed forms, a digest of their places, and all places."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(spans.count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans.written(fixed), 256).alias("base_sha256"), spans.written(F.col("secrets")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed forms, a digest of their places, and all places."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(spans.count(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"), spans.written(F.concat("base", "more")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from texts and labels outside fold 1 of 3 (``fold``), the held-out ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    learn = F.coalesce(fold(3), F.lit(0)) != 1
    model = toxicity.learn_toxicity(docs.where(learn), labels.where(learn))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (~learn).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays: the smallest doc_id of each group does."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _every_twentieth(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % 20 == 0)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    vectors = table(spark, folder, "embeddings")
    return inner_products.top_inner_products(vectors, _every_twentieth(vectors), NEIGHBOURS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product, found with vantage-point trees."""
    vectors = table(spark, folder, "embeddings")
    return vantage_tree.nearest_neighbours(vectors, _every_twentieth(vectors), NEIGHBOURS)


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer and of a sentencepiece model match in every document.

    ``pieces`` is the path of the latter, by default ``piece_bpe_32k.model`` in the folder of TOKENIZER_DIR.
    """
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return alignment.align_documents(table(spark, folder, "documents"), tokenizer_definition(tokenizer), model)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, at each step of all 120 orders."""
    return filter_audit.audit_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def byte_merge_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every document by a file of token ranks and decode it again; digests of the ids and of the decoded bytes.

    ``ranks`` is the file's path, by default ``byte_bpe_multi_50k.tiktoken`` in the folder of TOKENIZER_DIR.
    """
    codec = byte_merges.ByteMerges(byte_merges.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    encoded = byte_merges.encode_texts(table(spark, folder, "documents"), codec)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(codec.decoded(F.col("tokens")), 256).alias("decoded_sha256"),
    )
