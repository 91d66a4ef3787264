"""Hard negatives against an exhaustive search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosspanel.llm import hard_negatives as module
from crosspanel.llm.hard_negatives import hard_negatives, walk


def brute_force(rows):
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    rows = {(i, label, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, label, v in rows}
    out = []
    for anchor, label, vector in rows:
        if anchor % 50:
            continue
        others = [(-sum(a * b for a, b in zip(vector, v)), i, y) for i, y, v in rows if i != anchor and len(v) == len(vector)]
        for score, positive, _ in sorted(o for o in others if o[2] == label)[:5]:
            hard = sorted(o for o in others if o[2] != label and 50 * -score <= 100 * -o[0] <= 95 * -score)[:3]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


def mined(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    df = df.selectExpr("*", "1 as part", "2 as vector", "3 as score")
    return sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 50 == 0).collect())


@pytest.mark.parametrize("blocks", [None, 60])
def test_equals_brute_force(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(module, "ANCHORS", 3)
        monkeypatch.setattr(module, "CANDIDATES", blocks)
    rnd = np.random.RandomState(1)
    vectors = rnd.normal(size=(400, 8)) + 2 * rnd.normal(size=(6, 8))[rnd.randint(0, 6, 400)]
    vectors[100:160] = vectors[100]
    vectors[200] = 0
    rows = [(k, int(rnd.randint(0, 3)), v.tolist()) for k, v in enumerate(vectors)]
    odd = [(450, None, [1.0] * 8), (451, 1, None), (452, 1, [None] + [1.0] * 7), (453, 1, [float("nan")] * 8), (500, 1, [float("inf")] * 8)]
    odd += [(550, 1, []), (551, 2, []), (600, 1, [1.0, 2.0]), (601, 1, [1.0, 3.0]), (602, 2, [1.0, 2.0]), (650, 9, [1.0] * 8), (None, 1, [1.0] * 8)]
    want = brute_force(rows + odd)
    assert len(want) > 60 and mined(spark, rows + odd + rows[:20]) == want


def test_no_vectors(spark):
    assert mined(spark, []) == []


def test_a_walk_ends_early_where_vectors_cluster(monkeypatch):
    """Clustered vectors need far fewer products than all pairs."""
    rnd = np.random.RandomState(2)
    centres = rnd.normal(size=(40, 32))
    of = rnd.randint(0, 40, 20000)
    vectors = np.floor(256 * (centres[of] + 0.05 * rnd.normal(size=(20000, 32)))).astype(np.int64)
    seen, products = [], module._products
    monkeypatch.setattr(module, "_products", lambda a, b: seen.append(len(a) * len(b)) or products(a, b))
    anchors, ids, labels = np.arange(0, 20000, 50), np.arange(20000), np.zeros(20000, np.int64)
    low = np.full(len(anchors), -(1 << 62))
    wishes = np.arange(len(anchors)), low, -low
    best = walk(vectors[anchors], anchors, labels[anchors], wishes, vectors, ids, labels, True, 5)
    for at in range(0, len(anchors), 37):
        score = vectors @ vectors[anchors[at]]
        score[anchors[at]] = -(1 << 62)
        assert best.id[best.ranking == at].tolist() == np.lexsort((ids, -score))[:5].tolist()
    assert sum(seen) < 0.5 * len(anchors) * len(vectors)
