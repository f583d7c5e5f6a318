"""Least squares from cross-product moments.

Regressions here are reduced, on Spark, to sums of cross products
``z z'`` with ``z = (1, x_1, ..., x_p, y)`` — one small vector per group or
per window. Only those sums reach Python, as Arrow batches inside a pandas
UDF, where NumPy solves all normal equations of a batch at once.

Moments are packed as the upper triangle of ``z z'`` in row-major order:
``(0,0), (0,1), ..., (0,m-1), (1,1), ..., (m-1,m-1)`` with ``m = p + 2``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.shipping import ship_by_value

ship_by_value(__name__)


def triangle_pairs(m: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(m) for b in range(a, m)]


def moment_columns(terms: list[Column]) -> list[Column]:
    """Products of every pair of ``terms`` (upper triangle, row-major)."""
    return [terms[a] * terms[b] for a, b in triangle_pairs(len(terms))]


def unpack(moments: np.ndarray, m: int) -> np.ndarray:
    """(B, m(m+1)/2) packed sums -> (B, m, m) symmetric matrices."""
    out = np.empty((moments.shape[0], m, m))
    for idx, (a, b) in enumerate(triangle_pairs(m)):
        out[:, a, b] = moments[:, idx]
        out[:, b, a] = moments[:, idx]
    return out


def batched_ols(moments: np.ndarray, m: int, cond_limit: float = 1e12):
    """Solve OLS for a batch of packed moment vectors.

    Column 0 of ``z`` is the intercept (so ``Z'Z[0,0]`` is the row count) and
    the last column is the response. Returns ``coef (B, k)``, ``se (B, k)``,
    ``rss (B,)`` and ``r2 (B,)``; rows whose design is singular (condition
    number above ``cond_limit``) or has no residual degrees of freedom are NaN.
    """
    zz = unpack(moments, m)
    k = m - 1
    xtx = zz[:, :k, :k]
    xty = zz[:, :k, k]
    yty = zz[:, k, k]
    n = zz[:, 0, 0]
    with np.errstate(all="ignore"):
        cond = np.linalg.cond(xtx)
    bad = ~np.isfinite(cond) | (cond > cond_limit) | (n - k <= 0)
    safe = np.where(bad[:, None, None], np.eye(k)[None, :, :], xtx)
    inv = np.linalg.inv(safe)
    coef = np.einsum("bij,bj->bi", inv, xty)
    rss = yty - np.einsum("bi,bi->b", coef, xty)
    rss = np.maximum(rss, 0.0)
    with np.errstate(all="ignore"):
        sigma2 = rss / (n - k)
        se = np.sqrt(sigma2[:, None] * np.diagonal(inv, axis1=1, axis2=2))
        ybar = xty[:, 0] / n
        tss = yty - n * ybar * ybar
        r2 = 1.0 - rss / tss
    coef[bad] = np.nan
    se[bad] = np.nan
    rss[bad] = np.nan
    r2[bad] = np.nan
    return coef, se, rss, r2, inv


def ols_with_aliasing(xtx: np.ndarray, xty: np.ndarray, tol: float = 1e-12):
    """OLS that drops a term that is a linear combination of earlier terms.

    Terms are tested in order with a sweep: a column whose residual variance
    after the kept earlier columns falls below ``tol`` times its own is
    aliased (1e-12 of a variance is 1e-6 of a length); its coefficient is NaN and it is left out of the fit.
    Returns ``(coef, kept)``.
    """
    k = xtx.shape[0]
    kept: list[int] = []
    for j in range(k):
        cols = kept + [j]
        sub = xtx[np.ix_(cols, cols)]
        if kept:
            a = sub[:-1, :-1]
            b = sub[:-1, -1]
            resid = sub[-1, -1] - b @ np.linalg.solve(a, b)
        else:
            resid = sub[-1, -1]
        if xtx[j, j] > 0 and resid > tol * xtx[j, j]:
            kept.append(j)
    coef = np.full(k, np.nan)
    if kept:
        coef[kept] = np.linalg.solve(xtx[np.ix_(kept, kept)], xty[kept])
    return coef, kept


def ols_result_type(k: int) -> T.StructType:
    """``c0..c{k-1}`` coefficients, ``s0..s{k-1}`` standard errors, ``rss``, ``r2``."""
    fields = [T.StructField(f"c{j}", T.DoubleType()) for j in range(k)]
    fields += [T.StructField(f"s{j}", T.DoubleType()) for j in range(k)]
    fields += [T.StructField("rss", T.DoubleType()), T.StructField("r2", T.DoubleType())]
    return T.StructType(fields)


def _solver(m: int):
    k = m - 1
    width = m * (m + 1) // 2

    def solve(moments: pd.DataFrame) -> pd.DataFrame:
        values = moments.to_numpy(dtype=float, na_value=np.nan)
        out = np.full((len(values), 2 * k + 2), np.nan)
        ok = ~np.isnan(values).any(axis=1)
        if ok.any():
            coef, se, rss, r2, _ = batched_ols(values[ok][:, :width], m)
            out[ok, :k] = coef
            out[ok, k:2 * k] = se
            out[ok, 2 * k] = rss
            out[ok, 2 * k + 1] = r2
        names = [f"c{j}" for j in range(k)] + [f"s{j}" for j in range(k)] + ["rss", "r2"]
        return pd.DataFrame(out, columns=names)

    return F.pandas_udf(solve, ols_result_type(k))


def solve_moments(moments: list[Column], m: int) -> Column:
    """Struct of OLS results from packed moment columns (see module docstring).

    The moments go to Python as plain double columns of an Arrow batch and
    every normal-equation system of the batch is solved in one NumPy call;
    results come back as plain double columns. A null moment, a singular
    design or no residual degrees of freedom give NaN, which callers turn
    into null.
    """
    arg = F.struct(*[c.alias(f"m{i}") for i, c in enumerate(moments)])
    return _solver(m)(arg)
