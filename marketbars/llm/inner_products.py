"""Exact top-k search by inner product that skips most products.

Candidates are processed by descending length.  No inner product exceeds the product of two
lengths (Cauchy-Schwarz), so a query is done once this falls below its k-th best score.  Before
a product is computed in full, its first few terms are summed in a basis rotated so that
these carry most of it (the right singular vectors of the block), and the rest is bounded by the
lengths of what remains of both vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.vectors import Leaders, search_blocks, usable

CHUNK = 1024
SLACK = 1e-9  # for rounding in the bounds, relative to the product of the lengths


def pruned_search(queries, query_ids, candidates, ids, k):
    """The k best candidates of every query within one block; exact for integer components."""
    lengths = np.linalg.norm(candidates, axis=1)
    order = np.argsort(-lengths, kind="stable")
    candidates, ids, lengths = candidates[order], ids[order], lengths[order]
    axes = np.linalg.eigh(candidates.T @ candidates)[1][:, ::-1]
    head = max(1, candidates.shape[1] // 2)
    turned, asked = candidates @ axes, queries @ axes
    rest, asked_rest = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(asked[:, head:], axis=1)
    reach = np.linalg.norm(queries, axis=1)
    leaders = Leaders(len(queries), k)
    for first in range(0, len(ids), CHUNK):
        part = slice(first, first + CHUNK)
        least = leaders.scores[:, -1]
        rows = np.flatnonzero(reach * lengths[first] * (1 + SLACK) >= least)
        if not len(rows):
            break
        bound = asked[rows, :head] @ turned[part, :head].T + np.outer(asked_rest[rows], rest[part])
        able = bound + SLACK * np.outer(reach[rows], lengths[part]) >= least[rows, None]
        able &= query_ids[rows, None] != ids[None, part]
        rows, able = rows[able.any(axis=1)], able[able.any(axis=1)]
        columns = np.flatnonzero(able.any(axis=0))
        if len(rows):
            scores = queries[rows] @ candidates[part][columns].T
            leaders.offer(rows, ids[part][columns], np.where(able[:, columns], scores, -np.inf))
    return leaders.found()


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 64.0) -> DataFrame:
    """The k vectors with the highest integer inner product for every query, without the query's own row.

    Both tables have ``vec_id`` and ``embedding``; each component x counts as floor(scale * x).
    Scores are exact up to 2**53.  For ties, left-out vectors and columns see ``vectors``.
    """
    steps = lambda df: usable(df).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))
    return search_blocks(steps(queries), steps(vectors), k, pruned_search, "long")
