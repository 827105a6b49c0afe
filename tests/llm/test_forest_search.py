"""Forest search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import forest_search

SCHEMA = "vec_id long, embedding array<double>, x string, leaf int, query_id long"


def brute_force(vectors, queries, k):
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    out = {}
    for q in queries:
        scores = x @ dict(vectors)[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def search(spark, rows, k=20):
    found = {}
    for r in forest_search.search_forest(spark.createDataFrame([(*r, "c", 1, 2) for r in rows], SCHEMA), F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


def test_small_tables_are_searched_whole(spark):
    # whole numbers give many ties; ids 200 to 239 are copies of one vector
    rng = np.random.default_rng(2)
    good = [(i, [float(c) for c in rng.integers(-3, 4, 5)]) for i in range(200)]
    good = [(i, v) for i, v in good if any(v)] + [(i, [1.0, 2.0, 0.0, 0.0, 1.0]) for i in range(200, 240)]
    odd = [(300, None), (320, [0.0] * 5), (340, [1.0, None]), (360, [float("nan")] * 5), (380, [float("inf")] * 5), (400, []), (None, [1.0] * 5)]
    expected = brute_force(good, [i for i, _ in good if i % 20 == 0], 20)
    found = search(spark, good + odd + good[:50])
    assert {q: [(i, s) for _, i, s in rows] for q, rows in found.items()} == expected
    assert all([r for r, *_ in rows] == list(range(1, 21)) for rows in found.values())


def test_few_or_no_vectors(spark):
    assert search(spark, []) == {}
    assert search(spark, [(20, [1.0])]) == {}
    assert search(spark, [(20, [1.0]), (21, [2.0, 5.0]), (40, [-1.0])]) == {20: [(1, 21, 2.0), (2, 40, -1.0)], 40: [(1, 20, -1.0), (2, 21, -2.0)]}


@pytest.mark.parametrize("norms", [False, True])
def test_recall_of_many_leaves(spark, monkeypatch, norms):
    monkeypatch.setattr(forest_search, "FIRST", 64)
    monkeypatch.setattr(forest_search, "LEAF", 64)
    monkeypatch.setattr(forest_search, "BLOCK", 50)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * 0.4
    if norms:
        x *= rng.exponential(size=(4000, 1))
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    expected, found = brute_force(vectors, range(0, 4000, 20), 20), search(spark, vectors)
    assert all(len(found[q]) == 20 for q in expected)
    hits = [len({i for i, _ in rows} & {i for _, i, _ in found[q]}) for q, rows in expected.items()]
    assert np.mean(hits) / 20 >= 0.9
    exact = dict(vectors)
    assert all(s == pytest.approx(np.dot(exact[q], exact[i])) for q, rows in found.items() for _, i, s in rows)
