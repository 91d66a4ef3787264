"""Model fits and scores against brute-force NumPy on the feature table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosspanel import defaults
from crosspanel.operators import features
from crosspanel.plans import jobs
from crosspanel.plans.analysis import Analysis

COLS = list(defaults.FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def frames(spark, sf001):
    a = Analysis.stored(spark, sf001)
    rows = a.split_rows().orderBy("country_name").toPandas()
    return rows


def _design(df):
    x = df[COLS].to_numpy(float)
    return np.column_stack([np.ones(len(x)), x]), df[defaults.LABEL_COLUMN].to_numpy(float)


def _poly(df):
    x = df[COLS].to_numpy(float)
    cols = [np.ones(len(x))] + [x[:, i] for i in range(6)] + [x[:, i] ** 2 for i in range(6)]
    cols += [x[:, i] * x[:, j] for i in range(6) for j in range(i + 1, 6)]
    return np.column_stack(cols)


def _ridge(x, y, alpha=defaults.RIDGE_ALPHA):
    mu, sd = x.mean(0), x.std(0)
    sd = np.where(sd > 0, sd, 1.0)
    z = (x - mu) / sd
    n = len(y)
    w = np.linalg.solve(z.T @ z / n + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()) / n)
    return w, y.mean(), mu, sd


def test_ols_matches_lstsq(spark, sf001, frames):
    train = frames[~frames.is_test]
    x, y = _design(train)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["variable"]: r["coef"] for r in jobs.ols_coefficients(spark, sf001).collect()}
    assert got["(intercept)"] == pytest.approx(beta[0], rel=1e-8, abs=1e-8)
    assert [got[c] for c in COLS] == pytest.approx(list(beta[1:]), rel=1e-8, abs=1e-8)


def test_polynomial_matches_min_norm_lstsq(spark, sf001, frames):
    train = frames[~frames.is_test]
    x = _poly(train)
    y = train[defaults.LABEL_COLUMN].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = jobs.polynomial_coefficients(spark, sf001).toPandas()
    assert len(got) == 28
    a = jobs._analysis(spark, sf001)
    fit = a.holdout_fits()[defaults.MODEL_POLY]
    pred_np = x @ beta
    pred_fit = x @ fit.coef
    assert np.allclose(pred_np, pred_fit, rtol=1e-7, atol=1e-7)


def test_ridge_reaches_the_exact_minimum(spark, sf001, frames):
    train = frames[~frames.is_test]
    x = train[COLS].to_numpy(float)
    y = train[defaults.LABEL_COLUMN].to_numpy(float)
    w, b, mu, sd = _ridge(x, y)
    got = {r["variable"]: r["coef"] for r in jobs.ridge_regression(spark, sf001).collect()}
    z = (x - mu) / sd

    def objective(wv, bv):
        return ((y - bv - z @ wv) ** 2).sum() / (2 * len(y)) + defaults.RIDGE_ALPHA / 2 * (wv @ wv)

    mine = objective(np.array([got[c] for c in COLS]), got["(intercept)"])
    assert mine <= objective(w, b) * (1 + 1e-6)


def test_pca_matches_eigh(spark, sf001):
    train = Analysis.stored(spark, sf001).pca_rows().where("not is_test").toPandas()
    assert train.country_name.duplicated().any()
    x = train[COLS].to_numpy(float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:2]
    got = jobs.pca_projection(spark, sf001).toPandas()
    for j, k in enumerate(order):
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comp = got[got.component == j + 1].set_index("feature").loc[COLS]
        assert comp.loading.to_numpy() == pytest.approx(v, abs=1e-8)
        assert comp.explained_variance.iloc[0] == pytest.approx(vals[k], rel=1e-8)
    scores = jobs.pca_scatter(spark, sf001).toPandas()
    assert len(scores) == len(train) and scores.pc1.var() == pytest.approx(vals[order[0]])
    assert abs(scores.pc1.mean()) < 1e-6 * max(1.0, scores.pc1.abs().max())


def _folds(n, k=5):
    base, extra = divmod(n, k)
    out = []
    for f in range(k):
        out += [f] * (base + (1 if f < extra else 0))
    return np.array(out)


def test_cross_validation_matches_brute_force(spark, sf001, frames):
    df = frames.sort_values("country_name", key=lambda s: s.map(lambda v: v.encode("utf-8")))
    x, y = _design(df)
    xp = _poly(df)
    folds = _folds(len(df))
    scores = {m: [] for m in defaults.MODELS}
    for k in range(5):
        tr, te = folds != k, folds == k
        preds = {
            defaults.MODEL_LINEAR: x[te] @ np.linalg.lstsq(x[tr], y[tr], rcond=None)[0],
            defaults.MODEL_POLY: xp[te] @ np.linalg.lstsq(xp[tr], y[tr], rcond=None)[0],
        }
        w, b, mu, sd = _ridge(x[tr, 1:], y[tr])
        preds[defaults.MODEL_RIDGE] = b + ((x[te, 1:] - mu) / sd) @ w
        for m, p in preds.items():
            e = y[te] - p
            scores[m].append(((e ** 2).mean(), 1 - (e ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum()))
    got = {r["model"]: r for r in jobs.cross_validate_models(spark, sf001).collect()}
    for m, s in scores.items():
        mse, r2 = np.mean([a for a, _ in s]), np.mean([b for _, b in s])
        assert got[m]["neg_mse"] == pytest.approx(round(-mse, 2), abs=0.0100001)
        assert got[m]["r2"] == pytest.approx(round(r2, 2), abs=0.0100001)


def test_holdout_predictions_and_metrics(spark, sf001, frames):
    train, test = frames[~frames.is_test], frames[frames.is_test]
    x, y = _design(train)
    xt, yt = _design(test)
    pred = xt @ np.linalg.lstsq(x, y, rcond=None)[0]
    got = jobs.model_predictions(spark, sf001).toPandas()
    lin = got[got.model == defaults.MODEL_LINEAR].set_index("country_name").loc[test.country_name]
    assert lin.predicted.to_numpy() == pytest.approx(pred, rel=1e-8, abs=1e-8)
    m = {r["model"]: r for r in jobs.regression_metrics(spark, sf001).collect()}[defaults.MODEL_LINEAR]
    e = yt - pred
    assert m["mse"] == pytest.approx((e ** 2).mean(), rel=1e-9)
    assert m["mae"] == pytest.approx(np.abs(e).mean(), rel=1e-9)
    trend = {r["model"]: r for r in jobs.prediction_trend(spark, sf001).collect()}[defaults.MODEL_LINEAR]
    slope, icpt = np.polyfit(yt, pred, 1)
    assert trend["slope"] == pytest.approx(slope, rel=1e-8) and trend["intercept"] == pytest.approx(icpt, rel=1e-8)


@pytest.mark.parametrize("advisory,parallel", [("64m", "true"), ("16m", "false")])
def test_large_folds_keep_every_row(spark, advisory, parallel):
    given = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": parallel,
    }
    before = {k: spark.conf.get(k) for k in given}
    for k, v in given.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(200_003).select(
            F.sha1(F.col("id").cast("string")).alias("country_name"), "id", F.rand(1).alias("x"), F.rand(2).alias("y")
        )
        folds = features.kfold_assign(rows, 5).cache()
        sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
        assert sizes == [40_001, 40_001, 40_001, 40_000, 40_000]
        assert folds.select("id").distinct().count() == 200_003
        ends = folds.groupBy("fold").agg(F.min("country_name").alias("a"), F.max("country_name").alias("b"))
        ends = [(r.a, r.b) for r in ends.orderBy("fold").collect()]
        assert all(left[1] < right[0] for left, right in zip(ends, ends[1:]))
        folds.unpersist()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
