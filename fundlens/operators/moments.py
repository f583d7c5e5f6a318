"""Sufficient statistics of linear models, aggregated by Spark.

Least squares, ridge, lasso and elastic net on squared loss depend on the
data only through ``n``, ``X'1``, ``X'X``, ``X'y`` and ``y'y``. These are
summed per year in one aggregate; any set of training or validation years
is then a sum of yearly blocks, so walk-forward folds, validation splits and
whole penalty paths cost no further pass over the data. Only these
model-sized matrices reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.linalg import triangle_pairs, unpack


@dataclass
class Moments:
    """Sums over rows of ``z z'`` with ``z = (1, x_1..x_p, y)``."""

    zz: np.ndarray  # (p + 2, p + 2)

    @property
    def n(self) -> float:
        return float(self.zz[0, 0])

    @property
    def p(self) -> int:
        return self.zz.shape[0] - 2

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.zz + other.zz)

    @staticmethod
    def zero(p: int) -> "Moments":
        return Moments(np.zeros((p + 2, p + 2)))

    def design(self):
        """``X'X`` and ``X'y`` including the intercept column, and ``y'y``."""
        k = self.p + 1
        return self.zz[:k, :k], self.zz[:k, k], self.zz[k, k]

    def centered(self):
        """Means of x and y, population covariance of x and covariance of x with y."""
        n = self.n
        sx = self.zz[0, 1:self.p + 1] / n
        sy = self.zz[0, self.p + 1] / n
        cxx = self.zz[1:self.p + 1, 1:self.p + 1] / n - np.outer(sx, sx)
        cxy = self.zz[1:self.p + 1, self.p + 1] / n - sx * sy
        vy = self.zz[self.p + 1, self.p + 1] / n - sy * sy
        return sx, sy, cxx, cxy, vy

    def mse(self, intercept: float, coef: np.ndarray) -> float:
        """Mean squared error of ``intercept + x'coef`` over these rows."""
        b = np.concatenate([[intercept], np.nan_to_num(coef)])
        xtx, xty, yty = self.design()
        return float((yty - 2 * b @ xty + b @ xtx @ b) / self.n)


def yearly_moments(df: DataFrame, features: list[str], target: str,
                   year_col: str = "year") -> dict[int, Moments]:
    """One aggregate over ``df``: the moment block of every year.

    Rows with a null target or feature are left out.
    """
    complete = F.col(target).isNotNull()
    for c in features:
        complete = complete & F.col(c).isNotNull()
    terms = [F.lit(1.0)] + [F.col(c).cast("double") for c in features] + [F.col(target)]
    pairs = triangle_pairs(len(terms))
    aggs = [F.sum(terms[a] * terms[b]).alias(f"m{i}") for i, (a, b) in enumerate(pairs)]
    rows = df.where(complete).groupBy(year_col).agg(*aggs).collect()
    out = {}
    for r in rows:
        packed = np.array([[r[f"m{i}"] for i in range(len(pairs))]], dtype=float)
        out[int(r[year_col])] = Moments(unpack(packed, len(terms))[0])
    return out


def total(blocks: dict[int, Moments], years, p: int) -> Moments:
    out = Moments.zero(p)
    for y in years:
        if y in blocks:
            out = out + blocks[y]
    return out


# ------------------------------------------------------------------ solvers

def ols_aliased(m: Moments):
    """OLS with intercept; a term that is a linear combination of earlier terms
    is dropped (coefficient NaN). Returns ``(intercept, coef)``."""
    from fundlens.functions.linalg import ols_with_aliasing

    xtx, xty, _ = m.design()
    coef, _kept = ols_with_aliasing(xtx, xty)
    return float(np.nan_to_num(coef[0])), coef[1:]


def soft(x: float, t: float) -> float:
    return np.sign(x) * max(abs(x) - t, 0.0)


def coordinate_descent(gram: np.ndarray, corr: np.ndarray, l1: np.ndarray, l2: float,
                       start: np.ndarray | None = None, tol: float = 1e-8,
                       max_iter: int = 10000) -> np.ndarray:
    """Minimise ``b'Gb/2 - c'b + sum_j l1_j |b_j| + l2 ||b||^2 / 2`` by coordinate descent.

    Full sweeps alternate with sweeps over the active (non-zero) set until a
    full sweep changes nothing, the usual strategy for sparse paths.
    """
    p = len(corr)
    b = np.zeros(p) if start is None else start.copy()
    diag = np.diag(gram)
    grad_part = gram @ b
    usable = [j for j in range(p) if diag[j] > 0]

    def sweep(indices) -> float:
        biggest = 0.0
        for j in indices:
            rho = corr[j] - grad_part[j] + diag[j] * b[j]
            new = soft(rho, l1[j]) / (diag[j] + l2)
            delta = new - b[j]
            if delta != 0.0:
                grad_part[:] += gram[:, j] * delta
                b[j] = new
                biggest = max(biggest, abs(delta) * np.sqrt(diag[j]))
        return biggest

    for _ in range(max_iter):
        if sweep(usable) < tol:
            break
        active = [j for j in usable if b[j] != 0.0]
        for _ in range(max_iter):
            if sweep(active) < tol:
                break
    return b


def elastic_net_path(m: Moments, alpha: float, n_lambda: int = 100,
                     min_ratio: float = 1e-4, lambdas=None):
    """Elastic-net path on standardised features (population sd), centred target.

    Minimises ``RSS/(2n) + lam (alpha |b|_1 + (1 - alpha) |b|^2 / (2 sd(y)))`` in
    the standardised scale: penalties are set for a target of unit variance. ``lam_max = max_j |z_j'y| / (n max(alpha, 1e-3))`` and
    the path has ``n_lambda`` log-spaced values down to ``min_ratio * lam_max``.
    Yields ``(lam, intercept, coef)`` on the original scale.
    """
    mx, my, cxx, cxy, vy = m.centered()
    sd = np.sqrt(np.maximum(np.diag(cxx), 0.0))
    sd_y = np.sqrt(vy) if vy > 0 else 1.0
    live = sd > 1e-12
    scale = np.where(live, sd, 1.0)
    r = cxx / np.outer(scale, scale)
    r[~live, :] = 0.0
    r[:, ~live] = 0.0
    c = np.where(live, cxy / scale, 0.0)
    if lambdas is None:
        lam_max = np.max(np.abs(c)) / max(alpha, 1e-3) if c.size else 0.0
        if lam_max <= 0:
            lam_max = 1e-12
        lambdas = lam_max * np.logspace(0, np.log10(min_ratio), n_lambda)
    b = np.zeros(len(c))
    for lam in lambdas:
        l1 = np.full(len(c), lam * alpha)
        b = coordinate_descent(r, c, l1, lam * (1 - alpha) / sd_y, start=b)
        coef = np.where(live, b / scale, 0.0)
        yield float(lam), float(my - coef @ mx), coef
