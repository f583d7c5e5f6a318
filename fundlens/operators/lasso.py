"""Plug-in penalty lasso on the expanded predictor set.

The design is the 17 standardised predictors, their squares and pairwise
products (170 terms). The fit needs the centred Gram matrix of the terms
and the target, which MLlib's ``Correlation`` and ``Summarizer`` compute
with tree aggregation; the penalty loadings of each round are one Spark
aggregate over the residuals. Only 171 x 171 matrices reach the driver,
where the weighted lasso is solved by coordinate descent.

Penalty: ``lambda0 = 2 c sqrt(n) Phi^-1(1 - gamma / (2 p))`` with
``gamma = 0.1 / ln n``; loadings ``psi_j = sqrt(mean(x_j^2 e^2))`` on centred
terms, starting from the residuals of least squares on the five terms most
correlated with the target, for at most 15 rounds. The objective is
``RSS + lambda0 * sum_j psi_j |b_j|``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.moments import coordinate_descent

# Slack of the plug-in penalty for estimates that are not refitted without penalty.
PLUG_IN_C = 0.5
MAX_ROUNDS = 15
START_TERMS = 5


def term_type(name: str) -> str:
    """``interaction`` for ``a_x_b``, ``squared`` for ``c_sq``, else ``original``."""
    if "_x_" in name:
        return "interaction"
    if name.endswith("_sq"):
        return "squared"
    return "original"


def centred_gram(rows: DataFrame, terms: list[str], target: str):
    """Means, centred Gram ``X_c'X_c``, ``X_c'y_c``, ``y_c'y_c`` and ``n`` of complete rows."""
    cols = terms + [target]
    vec = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="skip").transform(
        rows.select(*cols))
    summary = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v"))
                         .alias("s")).first().s
    n = float(summary["count"])
    mean = np.asarray(summary["mean"].toArray())
    var = np.asarray(summary["variance"].toArray())
    corr = np.asarray(Correlation.corr(vec, "_v").first()[0].toArray())
    corr = np.nan_to_num(corr)
    sd = np.sqrt(np.maximum(var, 0.0))
    cov = corr * np.outer(sd, sd)
    gram = (n - 1.0) * cov
    k = len(terms)
    return n, mean[:k], mean[k], gram[:k, :k], gram[:k, k], gram[k, k]


def squared_deviations(rows: DataFrame, terms: list[str], means: np.ndarray) -> DataFrame:
    """Rows with a vector ``_xsq`` of squared centred terms, assembled once per fit."""
    sq = [F.pow(F.col(t) - F.lit(float(mu)), 2).alias(f"_sq{i}")
          for i, (t, mu) in enumerate(zip(terms, means))]
    wide = rows.select(*terms, *sq, *[c for c in rows.columns if c not in terms])
    return VectorAssembler(inputCols=[f"_sq{i}" for i in range(len(terms))],
                           outputCol="_xsq").transform(wide)


def loadings(rows: DataFrame, terms: list[str], target: str, means: np.ndarray,
             ybar: float, coef: np.ndarray) -> np.ndarray:
    """``sqrt(mean(x_c^2 e^2))`` per term for residuals ``e`` of centred ``coef``.

    One MLlib ``Summarizer`` pass: the mean of the squared-deviation vector
    weighted by ``e^2``, rescaled by the total weight over the row count.
    """
    fitted = F.lit(ybar)
    for name, b, mu in zip(terms, coef, means):
        if b != 0.0:
            fitted = fitted + F.lit(float(b)) * (F.col(name) - F.lit(float(mu)))
    scored = rows.withColumn("_e2", F.pow(F.col(target) - fitted, 2))
    stats = scored.select(
        Summarizer.mean(F.col("_xsq"), F.col("_e2")).alias("m"),
        F.sum("_e2").alias("w"), F.count(F.lit(1)).alias("n")).first()
    if not stats.w:
        return np.zeros(len(terms))
    weighted = np.asarray(stats.m.toArray())
    return np.sqrt(np.maximum(weighted * stats.w / stats.n, 0.0))


def plug_in_lasso(rows: DataFrame, terms: list[str], target: str, c: float = PLUG_IN_C,
                  max_rounds: int = MAX_ROUNDS, tol: float = 1e-5):
    """Fit on ``rows``; returns ``(intercept, coef)`` with coefficients of every term."""
    complete = F.col(target).isNotNull()
    for t in terms:
        complete = complete & F.col(t).isNotNull()
    rows = rows.where(complete)
    n, means, ybar, gram, xty, _ = centred_gram(rows, terms, target)
    p = len(terms)
    if n < 2:
        return float("nan"), np.full(p, np.nan)
    rows = squared_deviations(rows.select(*terms, target), terms, means)
    gamma = 0.1 / math.log(n)
    lambda0 = 2.0 * c * math.sqrt(n) * NormalDist().inv_cdf(1.0 - gamma / (2.0 * p))
    diag = np.diag(gram)
    sd = np.sqrt(np.maximum(diag, 0.0))
    yy = rows.agg(F.sum(F.pow(F.col(target) - F.lit(ybar), 2))).first()[0] or 0.0
    corr = np.where(sd > 0, xty / np.where(sd > 0, sd, 1.0) / math.sqrt(max(yy, 1e-300)), 0.0)
    start = [int(j) for j in np.argsort(-np.abs(corr))[:START_TERMS] if sd[j] > 0]
    coef = np.zeros(p)
    if start:
        sub = gram[np.ix_(start, start)]
        coef[start] = np.linalg.lstsq(sub, xty[start], rcond=None)[0]
    psi = loadings(rows, terms, target, means, ybar, coef)
    b = np.zeros(p)
    for _ in range(max_rounds):
        penalty = lambda0 * psi / 2.0
        b = coordinate_descent(gram, xty, penalty, 0.0, start=b)
        new_psi = loadings(rows, terms, target, means, ybar, b)
        done = np.max(np.abs(new_psi - psi)) < tol
        psi = new_psi
        if done:
            break
    intercept = float(ybar - b @ means)
    return intercept, b
