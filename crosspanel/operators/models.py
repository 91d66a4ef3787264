"""Regression models, PCA and their scores.

Fitting works on sufficient statistics computed on the executors:

* every task reduces its rows of ``[terms | label]`` to the triangular factor
  R of a QR decomposition (``mapInPandas`` with NumPy, Arrow batches);
* the factors are merged in a tree on the executors, and the driver stacks
  the few that remain (small matrices, never the rows) and factors them
  again.  Stacking R factors is exact: the stacked factors have the same
  Gram matrix as the rows, so least squares on them gives the same solution,
  and QR keeps the conditioning of the rows instead of squaring it as the
  normal equations would.

Cross-validation groups the factors by fold, so the training factor of each
fold is the stack of the other folds' factors: one pass fits every fold.
Predictions and scores are Spark column expressions over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosspanel import defaults
from crosspanel.operators.features import polynomial_terms
from crosspanel.operators.qr_tasks import merge_factors, partition_factors, reduce_stack

_R_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.LongType()),
        T.StructField("part", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("r", T.ArrayType(T.DoubleType())),
    ]
)

# Factors per group that reach the driver.
FAN_IN = 64



def qr_factors(df: DataFrame, columns: Sequence[Column], group: Column | None = None) -> dict[int, np.ndarray]:
    """R factor of the rows ``columns`` per group (an integer column), computed on the executors.

    Each task factors its own rows; one grouped ``applyInPandas`` step then
    merges the factors into ``FAN_IN`` per group.  The driver receives at most
    ``FAN_IN × #groups × width`` rows, whatever the number of rows or tasks.
    """
    width = len(columns)
    g = (group if group is not None else F.lit(0)).cast("long").alias("grp")
    rows = df.select(g, F.array(*[c.cast("double") for c in columns]).alias("x"))
    parts = rows.mapInPandas(partition_factors(width), _R_SCHEMA)
    parts = parts.withColumn("part", F.pmod("part", F.lit(FAN_IN)))
    parts = parts.groupBy("grp", "part").applyInPandas(merge_factors, _R_SCHEMA)
    stacks: dict[int, list] = {}
    for p in parts.collect():
        stacks.setdefault(p["grp"], []).append(p["r"])
    return {k: reduce_stack(np.asarray(v, dtype=float)) for k, v in stacks.items()}


def combine(factors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """One R factor of the union of the row sets behind several factors."""
    mats = [f for f in factors if f.size]
    if not mats:
        return np.zeros((0, width))
    return reduce_stack(np.vstack(mats))


@dataclass
class LinearFit:
    """Coefficients on named terms, plus the intercept; predicts with a column expression."""

    names: list[str]
    coef: np.ndarray
    intercept: float
    exprs: list[Column]

    def predict(self) -> Column:
        out = F.lit(float(self.intercept))
        for c, e in zip(self.coef, self.exprs):
            out = out + F.lit(float(c)) * e
        return out


def lstsq_min_norm(r: np.ndarray) -> np.ndarray:
    """Minimum-norm least-squares solution from the R factor of ``[X | y]``."""
    return np.linalg.lstsq(r[:, :-1], r[:, -1], rcond=None)[0]


def fit_ols(r: np.ndarray, names: Sequence[str], exprs: Sequence[Column]) -> LinearFit:
    """Least squares with an intercept; ``r`` is the factor of ``[1 | X | y]``."""
    beta = lstsq_min_norm(r)
    return LinearFit(list(names), beta[1:], float(beta[0]), list(exprs))


def fit_smallest(r: np.ndarray, names: Sequence[str], exprs: Sequence[Column]) -> LinearFit:
    """Least squares with the smallest coefficients that fit equally well; the intercept may have any size.

    ``r`` is the factor of ``[1 | X | y]``; without its first row and column it
    is that of the centred columns.
    """
    r = np.linalg.qr(r, mode="r")
    coef = np.linalg.lstsq(r[1:, 1:-1], r[1:, -1], rcond=1e-10)[0] if len(r) > 1 else np.zeros(len(names))
    means = r[0, 1:] / r[0, 0]
    return LinearFit(list(names), coef, float(means[-1] - means[:-1] @ coef), list(exprs))


def fit_polynomial(r: np.ndarray, names: Sequence[str], exprs: Sequence[Column]) -> LinearFit:
    """Least squares on the expanded terms (the first term is the constant '1')."""
    beta = lstsq_min_norm(r)
    return LinearFit(list(names), beta, 0.0, list(exprs))


def gram_moments(r: np.ndarray):
    """Count, means and centred cross-products from the factor of ``[1 | X | y]``."""
    g = r.T @ r
    n = g[0, 0]
    s = g[0, 1:]
    mean = s / n
    centred = g[1:, 1:] - np.outer(s, s) / n
    return n, mean, centred


def fit_ridge(
    r: np.ndarray, names: Sequence[str], exprs: Sequence[Column], alpha: float = defaults.RIDGE_ALPHA
) -> tuple[LinearFit, np.ndarray, float]:
    """L2-penalised least squares on features standardised by training mean and population deviation.

    Minimises (1/2n)·Σ(y − b − w·z)² + (α/2)·‖w‖² exactly: with centred z the
    intercept is the label mean and w solves (ZᵀZ/n + αI) w = Zᵀy/n.  Returns
    the fit on the raw scale, the standardised coefficients and the intercept.
    """
    n, mean, c = gram_moments(r)
    p = len(names)
    cxx, cxy = c[:p, :p], c[:p, p]
    sd = np.sqrt(np.maximum(np.diag(cxx), 0.0) / n)
    live = sd > 0
    scale = np.where(live, sd, 1.0)
    zz = cxx / np.outer(scale, scale) / n
    zy = cxy / scale / n
    zz[~live, :] = 0.0
    zz[:, ~live] = 0.0
    zy[~live] = 0.0
    w = np.linalg.solve(zz + alpha * np.eye(p), zy)
    b = float(mean[p])
    raw = w / scale
    raw_intercept = b - float(np.sum(raw * mean[:p]))
    return LinearFit(list(names), raw, raw_intercept, list(exprs)), w, b


def pca_from_factor(r: np.ndarray, k: int = 2):
    """Means, eigenvalues and unit loadings of the top-k components (covariance with n − 1).

    Each component is signed so that its largest-magnitude loading is positive.
    """
    n, mean, c = gram_moments(r)
    cov = c / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return mean, vals, vecs


# -- the three compared models ------------------------------------------------


def _linear_columns(features: Sequence[str], label: str):
    exprs = [F.col(c) for c in features]
    return [F.lit(1.0), *exprs, F.col(label)], list(features), exprs


def _poly_columns(features: Sequence[str], label: str):
    terms = polynomial_terms(features)
    names = [n for n, _ in terms]
    exprs = [e for _, e in terms]
    return [*exprs, F.col(label)], names, exprs


def fit_models(
    factors_linear: np.ndarray,
    factors_poly: np.ndarray,
    features: Sequence[str],
    alpha: float = defaults.RIDGE_ALPHA,
) -> dict[str, LinearFit]:
    _, lin_names, lin_exprs = _linear_columns(features, defaults.LABEL_COLUMN)
    _, poly_names, poly_exprs = _poly_columns(features, defaults.LABEL_COLUMN)
    return {
        defaults.MODEL_LINEAR: fit_ols(factors_linear, lin_names, lin_exprs),
        defaults.MODEL_RIDGE: fit_ridge(factors_linear, lin_names, lin_exprs, alpha)[0],
        defaults.MODEL_POLY: fit_polynomial(factors_poly, poly_names, poly_exprs),
    }


def training_factors(
    df: DataFrame, features: Sequence[str], group: Column | None = None
) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """R factors of the linear and the polynomial design per group, in one pass over the rows.

    Both designs are concatenated into one row; the factor of the
    concatenation is split afterwards by refactoring the column blocks.
    """
    lin_cols, _, _ = _linear_columns(features, defaults.LABEL_COLUMN)
    poly_cols, _, _ = _poly_columns(features, defaults.LABEL_COLUMN)
    both = qr_factors(df, [*lin_cols, *poly_cols], group)
    w = len(lin_cols)
    lin = {g: reduce_stack(r[:, :w]) for g, r in both.items()}
    poly = {g: reduce_stack(r[:, w:]) for g, r in both.items()}
    return lin, poly


def predictions(df: DataFrame, fits: dict[str, LinearFit], keep: Sequence[str]) -> DataFrame:
    """``(*keep, model, predicted)``: one row per input row and model."""
    arr = F.array(*[F.struct(F.lit(m).alias("model"), f.predict().alias("predicted")) for m, f in fits.items()])
    return df.select(*keep, F.inline(arr))


def regression_metrics(preds: DataFrame, actual: str = "actual", predicted: str = "predicted",
                       group: Sequence[str] = ("model",)) -> DataFrame:
    """``(*group, n, mae, mse, rmse, r2)``; r2 = 1 − SSE/SST around the group's mean (null if SST = 0)."""
    e = F.col(predicted) - F.col(actual)
    agg = preds.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(actual) * F.count("*")).alias("_sst"),
    )
    return agg.select(
        *group, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
