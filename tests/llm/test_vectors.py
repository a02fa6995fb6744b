"""Vector searches against brute force."""

import numpy as np
import pytest

from marketbars.llm.inner_products import top_inner_products
from marketbars.llm.vantage_tree import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    points = (draw.normal(size=(900, 12)) * draw.uniform(0.2, 1, (900, 1))).astype(np.float32)
    points[100:300] = points[100]  # many equal rows
    return points


def frame(spark, points):
    odd = [(5000, None, 1), (5001, [None] * 12, 1), (5002, [float("nan")] * 12, 1), (5003, [float("inf")] * 12, 1), (None, [1.0] * 12, 1)]
    return spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)] + odd, SCHEMA)


def expected(points, query, k):
    scores = points @ points[query]
    return [(i, scores[i]) for i in np.lexsort((np.arange(len(points)), -scores)) if i != query][:k]


@pytest.mark.parametrize("search, form", [(top_inner_products, lambda p: np.floor(64 * p.astype(float))), (lambda *a: nearest_neighbours(*a, factor=1.0), lambda p: p.astype(float))])
def test_search_equals_brute_force(spark, vectors, search, form):
    table = frame(spark, vectors)
    out = search(table, table.where("vec_id % 20 = 0"), 7).toPandas()
    assert set(out.query_id) == set(range(0, 900, 20))
    for query, own in out.groupby("query_id"):
        own = own.sort_values("rank")
        wanted = expected(form(vectors), query, 7)
        assert own["rank"].tolist() == [*range(1, 8)]
        assert own.vec_id.tolist() == [i for i, _ in wanted] and own.score.tolist() == pytest.approx([s for _, s in wanted])


def test_fewer_candidates_than_asked_for(spark, vectors):
    table = frame(spark, vectors[:4])
    for search in (top_inner_products, nearest_neighbours):
        assert search(table, table.where("vec_id = 0"), 7).count() == 3
        assert search(table.limit(0), table.limit(0), 7).count() == 0


def test_default_factor_keeps_recall(spark, vectors):
    table = frame(spark, vectors)
    out = nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).toPandas()
    hits = sum(len(set(own.vec_id) & {i for i, _ in expected(vectors.astype(float), q, 10)}) for q, own in out.groupby("query_id"))
    assert hits >= 0.9 * len(out)
