"""Approximate nearest neighbours by vantage-point trees, one for each shard of the vectors.

A tree node keeps one vector, its vantage point, and parts the others by whether they lie nearer
to it than the median.  A query at distance d from the vantage point, with its k-th best so far
at distance t, can skip the side it is not on if |d - median| > t (triangle inequality).
The search skips it already if |d - median| > factor * t: a factor of one is exact, a
smaller one is faster.

Nearness is the inner product.  One more component, the root of what a vector's squared length
lacks to the longest of the shard, makes the highest inner product the least distance.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.vectors import Leaders, search_blocks, usable

LEAF = 256
FACTOR = 0.5


def _distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((points - other) ** 2).sum(axis=1), 0))


def build(points: np.ndarray, members: np.ndarray, rng: np.random.Generator):
    """A leaf's members, or (vantage point, median distance, near side, far side); equal points share a leaf."""
    if len(members) > LEAF:
        vantage = int(rng.choice(members))
        distance = _distances(points[members], points[vantage])
        median = float(np.median(distance))
        near = distance <= median
        if not near.all():
            return vantage, median, build(points, members[near], rng), build(points, members[~near], rng)
        near = distance < median
        if near.any():
            return vantage, float(distance[near].max()), build(points, members[near], rng), build(points, members[~near], rng)
    return members


def tree_search(queries, query_ids, candidates, ids, k, factor: float = FACTOR):
    """The k nearest candidates of every query that the tree finds; all of them with a factor of one."""
    squares = (candidates**2).sum(axis=1)
    longest = squares.max()
    points = np.column_stack([candidates, np.sqrt(np.maximum(longest - squares, 0))])
    asked = np.column_stack([queries, np.zeros(len(queries))])
    base = (queries**2).sum(axis=1) + longest
    leaders = Leaders(len(queries), k)

    def visit(node, rows: np.ndarray) -> None:
        """Search below ``node`` for the queries ``rows``, all at once; each first on its own side."""
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            scores = queries[rows] @ candidates[node].T
            leaders.offer(rows, ids[node], np.where(query_ids[rows, None] == ids[None, node], -np.inf, scores))
            return
        vantage, median, near, far = node
        gap = _distances(asked[rows], points[vantage]) - median
        inside = gap <= 0
        for side, other, own in ((near, far, inside), (far, near, ~inside)):
            visit(side, rows[own])
            reach = np.sqrt(np.maximum(base[rows[own]] - 2 * leaders.scores[rows[own], -1], 0))
            visit(other, rows[own][np.abs(gap[own]) <= factor * reach * (1 + 1e-9)])

    visit(build(points, np.arange(len(ids)), np.random.default_rng(len(ids))), np.arange(len(queries)))
    owner, found, _ = leaders.found()
    place = np.argsort(ids, kind="stable")
    place = place[np.searchsorted(ids[place], found)]
    return owner, found, np.einsum("ij,ij->i", queries[owner], candidates[place])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, factor: float = FACTOR) -> DataFrame:
    """The k nearest vectors found for every query, without the query's own row.

    Both tables have ``vec_id`` and ``embedding``.  Zero vectors take no part; for ties, other left-out
    vectors and columns see ``vectors``.
    """
    some = lambda df: usable(df).where(F.exists("embedding", lambda x: x != 0))
    return search_blocks(some(queries), some(vectors), k, partial(tree_search, factor=factor))
