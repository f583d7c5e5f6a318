"""Alpha t-values of funds, and of resampled histories in which no fund has alpha.

Months are drawn, not rows: a run says how often each month counts, for all funds alike,
so that what funds have in common stays in the resampled histories. A refit then needs
only sums of per-month products weighted by these counts, which one matrix product gives
for all runs of a fund.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.shipping import ship_by_value

ship_by_value(__name__)

LEAST_MONTHS = 36
# Refitted t-values are counted in steps of this size, so that a run of any number of
# funds has a bounded number of different values.
STEP = 0.001
# Beyond this the t-value of a refit counts as this large.
MOST_T = 1000.0


def drawn_months(n_months: int, runs: int, seed: int) -> np.ndarray:
    """(runs, months): how often each run draws each month, ``n_months`` draws in all."""
    return np.random.default_rng(seed).multinomial(n_months, np.full(n_months, 1 / n_months), runs)


def fitted_alpha(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Classical t-value of the intercept (the first column) and the residuals.

    NaN for a singular design and for a fit that leaves nothing over.
    """
    n, k = x.shape
    q, r = np.linalg.qr(x)
    scale = np.abs(np.diagonal(r))
    if n <= k or scale.min() <= 1e-10 * np.sqrt(n) * np.abs(x).max(axis=0)[scale.argmin()]:
        return np.nan, np.zeros(n)
    coef = np.linalg.solve(r, q.T @ y)
    left = y - x @ coef
    if left @ left <= 1e-24 * (y @ y):
        return np.nan, np.zeros(n)
    spread = np.linalg.inv(r)[0]
    return coef[0] / np.sqrt(left @ left / (n - k) * (spread @ spread)), left


def refitted_alpha(x: np.ndarray, left: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """t-values of the intercept when row ``i`` counts ``counts[run, i]`` times, per run.

    ``left`` are the residuals of the fit to all rows: they differ from returns without
    alpha only by multiples of the factors, which change neither the intercept nor its
    error. NaN where fewer than ``LEAST_MONTHS`` rows are drawn or the design is singular.
    """
    k = x.shape[1]
    x = x / np.sqrt((x * x).mean(axis=0))
    n = counts.sum(axis=1)
    weights = counts.astype(float)
    gram = (weights @ (x[:, :, None] * x[:, None, :]).reshape(len(x), k * k)).reshape(-1, k, k)
    size = np.sqrt(np.maximum(np.diagonal(gram, axis1=1, axis2=2), 1e-300))
    usable = (n >= LEAST_MONTHS) & (np.linalg.det(gram / size[:, :, None] / size[:, None, :]) > 1e-12)
    gram[~usable] = np.eye(k)
    sides = np.stack([weights @ (x * left[:, None]), np.broadcast_to(np.eye(k)[0], (len(n), k))], axis=2)
    solved = np.linalg.solve(gram, sides)
    rest = weights @ (left * left) - (solved[:, :, 0] * sides[:, :, 0]).sum(axis=1)
    usable &= rest > 1e-12 * (weights @ (left * left))
    with np.errstate(all="ignore"):
        t = solved[:, 0, 0] / np.sqrt(rest / (n - k) * solved[:, 0, 1])
    return np.where(usable, t, np.nan)


def alpha_t_values(histories: DataFrame, factors: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Per fund ``alpha_t`` and ``steps``, its refitted t-values by run in units of ``STEP``.

    ``histories`` has one row per fund with the array ``rows`` of (month, rexcess), where
    month is a row of ``factors``. Values that do not exist are null.
    """
    design = np.column_stack([np.ones(len(factors)), factors])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                actual, steps = [], []
                for rows in batch.column("rows").slice(start, 256).to_pylist():
                    month = np.array([r["month"] for r in rows])
                    t, left = fitted_alpha(design[month], np.array([r["rexcess"] for r in rows]))
                    actual.append(None if np.isnan(t) else float(t))
                    again = (np.full(len(counts), np.nan) if np.isnan(t) else
                             refitted_alpha(design[month], left, counts[:, month]))
                    steps.append(pa.array(np.rint(np.clip(again, -MOST_T, MOST_T) / STEP), from_pandas=True)
                                 .cast(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(actual, pa.float64()), pa.array(steps, pa.list_(pa.int32()))], ["alpha_t", "steps"])

    return histories.select("rows").mapInArrow(fit, "alpha_t double, steps array<int>")


def simulated_percentiles(fits: DataFrame, percentiles: list[int]) -> DataFrame:
    """Per run the array ``simulated`` of percentiles across funds, linearly interpolated."""
    counted = (fits.select(F.posexplode("steps").alias("run", "step")).where("step is not null")
               .groupBy("run", "step").agg(F.count(F.lit(1)).alias("n")))
    wanted = F.array(*[F.lit(p / 100) for p in percentiles])
    return counted.groupBy("run").agg(
        F.transform(F.percentile("step", wanted, F.col("n")), lambda x: x * STEP).alias("simulated"))
