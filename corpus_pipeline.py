"""From raw documents to training tokens: filter, deduplicate, mask, mix, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame; what it returns is written as
Parquet and read again as the next one's ``docs``.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import bpe, jobs, mixture, near_duplicates, secret_scan, toxicity
from marketbars.sources.stored import store_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity, learnt from the ``labels`` table, is below the limit."""
    model = toxicity.learn_toxicity(docs, jobs.table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < jobs.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies, and all documents without copies."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies, _ = store_table(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` counted anew."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to the target weights of their sources; a document drawn twice is there twice."""
    return mixture.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-pair tokens of every document."""
    encoded = bpe.encode_documents(docs.select("doc_id", "source", "text"), jobs.tokenizer_definition())
    return encoded.select("doc_id", "source", F.coalesce(F.size("tokens"), F.lit(0)).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs, _ = store_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
