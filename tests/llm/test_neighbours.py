"""Nearest vectors against an exhaustive search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from crosspanel.llm import neighbours
from crosspanel.llm.neighbours import nearest_neighbours


def search(spark, rows, **more):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as cell", "2 as score")
    return nearest_neighbours(df, F.col("vec_id") % 20 == 0, **more)


def test_recall_order_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_PART", 50)
    rnd = np.random.RandomState(1)
    vectors = (rnd.normal(size=(800, 24)) + 2 * rnd.normal(size=(12, 24))[rnd.randint(0, 12, 800)]).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1020, []), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] + [1.0] * 23), (1040, [1.0, 2.0]), (1005, [float("inf")] * 24)]
    got = search(spark, rows + odd).toPandas().sort_values(["query_id", "rank"])
    exact = vectors.astype(float) @ vectors.astype(float).T
    found = 0
    for query, part in got.groupby("query_id"):
        assert part["rank"].tolist() == list(range(1, 21)) and query not in part.vec_id.tolist()
        assert np.allclose(part.score, exact[query, part.vec_id])
        assert part.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist() == part.vec_id.tolist()
        best = sorted((-round(s, 9), k) for k, s in enumerate(exact[query]) if k != query)[:20]
        found += len({k for _, k in best} & set(part.vec_id))
    assert got.query_id.nunique() == 40 and found / 800 >= 0.9


def test_few_candidates_and_empty(spark):
    got = search(spark, [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.1])]).collect()
    assert [tuple(r)[:3] for r in got] == [(0, 1, 1), (0, 2, 2)]
    assert search(spark, []).collect() == []


def test_every_query_gets_all_it_can(spark):
    rnd = np.random.RandomState(2)
    rows = [(k, v.tolist()) for k, v in enumerate(rnd.normal(size=(15, 64)))] + [(100 + k, v.tolist()) for k, v in enumerate(rnd.normal(size=(41, 32)))]
    counts = {r.query_id: r["count"] for r in search(spark, rows).groupBy("query_id").count().collect()}
    assert counts == {0: 14, 100: 20, 120: 20, 140: 20}


def test_recall_with_vectors_of_different_lengths(spark):
    rnd = np.random.RandomState(3)
    vectors = rnd.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1:4] *= 10
    vectors[2000:] *= rnd.uniform(0.5, 2, size=(2000, 1))
    vectors = vectors.astype(np.float32)
    got = search(spark, [(k, v.tolist()) for k, v in enumerate(vectors)]).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    found = 0
    for query, part in got.groupby("query_id"):
        exact[query, query] = -np.inf
        assert len(part) == 20
        found += len(set(np.argsort(-exact[query])[:20]) & set(part.vec_id))
    assert got.query_id.nunique() == 200 and found / 4000 >= 0.93, found / 4000
