"""Top-k search of many query vectors against a table of vectors, block by block.

Vectors are packed into blocks by a hash of their ids.  Every block of queries meets every
block of candidates in a task of its own, which returns the best of that block; a ranked merge
of these is the result.  No task holds more than two blocks, however large the table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192

#: (queries, their ids, candidates, their ids, k) -> positions of queries, ids found, scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of vectors that are neither null nor hold null or non-finite components.

    A vector without components, or with a null id, is left out as well.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where((F.size("embedding") > 0) & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def _pack(table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return pa.table({
        "size": table["size"][:1], "block": table["block"][:1], "ids": pa.array([table["vec_id"].to_numpy().tobytes()]), "packed": pa.array([values.astype(np.float64).tobytes()], pa.large_binary()).cast(pa.binary()),
    })


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Blocks of vectors with the same number of components, of about ``rows`` each."""
    n = vectors.count() // rows + 1
    keyed = vectors.select(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("block"), "vec_id", "embedding")
    return keyed.groupBy("size", "block").applyInArrow(_pack, "size int, block int, ids binary, packed binary"), n


def best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of every owner, ties to the smaller id, by owner and rank."""
    order = np.lexsort((ids, -scores, owner))
    owner = owner[order]
    first = np.searchsorted(owner, owner)
    return order[np.arange(len(order)) - first < k]


class Leaders:
    """The k best candidates so far of each query."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores`` of the queries ``rows`` (ascending) for candidates ``ids``; -inf does not count."""
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        least = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1]
        owner, place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        found = np.where(place < self.k, self.ids[rows[owner], np.minimum(place, self.k - 1)], np.append(np.zeros(self.k, np.int64), ids)[place])
        value = scores[owner, place]
        kept = best(owner, found, value, self.k)
        owner = owner[kept]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        self.scores[rows], self.ids[rows] = -np.inf, np.iinfo(np.int64).max
        self.scores[rows[owner], rank], self.ids[rows[owner], rank] = value[kept], found[kept]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner, rank = np.nonzero(self.scores > -np.inf)
        return owner, self.ids[owner, rank], self.scores[owner, rank]


def search_blocks(queries: DataFrame, candidates: DataFrame, k: int, search: Search, score: str = "double") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best candidates of every query.

    Both tables come from ``usable``.  Only vectors with equally many components meet, and a query
    never finds the row with its own id.  Ties go to the smaller vec_id.
    """
    asked, n = _blocks(queries, BLOCK_ROWS)
    given, _ = _blocks(candidates, BLOCK_ROWS)
    given = given.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    asked = asked.select("size", F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("packed").alias("queries"))
    pairs = given.join(asked.hint("shuffle_merge"), ["size", "asked"]).repartition("size", "asked", "block")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                q, c = (np.frombuffer(row[x]).reshape(-1, row["size"]) for x in ("queries", "packed"))
                q_ids, c_ids = (np.frombuffer(row[x], np.int64) for x in ("query_ids", "ids"))
                owner, ids, scores = search(q, q_ids, c, c_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[owner]), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast(score).alias("score"))
