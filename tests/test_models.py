"""Regression kernels, penalised fits, resumable folds and ingestion checks."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.operators import moments as mom
from fundlens.operators import rolling
from fundlens.plans import forecasting
from fundlens.sources import clean, sinks

FACTORS = ["mktrf", "smb", "hml", "rmw", "cma", "umd"]


def _monthly(n_months=60, fund=1, seed=0, nulls=()):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_months):
        year, month = 2000 + i // 12, i % 12 + 1
        f = rng.normal(0, 0.04, 6)
        y = 0.001 + f @ np.array([1.0, 0.3, -0.2, 0.1, 0.05, -0.1]) + rng.normal(0, 0.01)
        rows.append((fund, dt.date(year, month, 28), None if i in nulls else float(y),
                     *[float(v) for v in f]))
    return rows


def test_rolling_fit_matches_direct_least_squares(spark):
    rows = _monthly(60, nulls={3, 10, 40})
    df = spark.createDataFrame(rows, "crsp_fundno long, caldt date, rexcess double, "
                               + ", ".join(f"{c} double" for c in FACTORS))
    got = rolling.rolling_factor_ols(df).orderBy("caldt").collect()
    for i, r in enumerate(got):
        window = [w for w in rows[max(0, i - 36):i] if w[2] is not None]
        assert r.n_used == len(window)
        if i < 36 or len(window) < 30:
            assert r.alpha_hat is None
            continue
        x = np.array([[1.0, *w[3:]] for w in window])
        y = np.array([w[2] for w in window])
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        resid = y - x @ b
        se = np.sqrt(resid @ resid / (len(y) - 7) * np.diag(np.linalg.inv(x.T @ x)))
        assert r.mktrf_b == pytest.approx(b[1], rel=1e-8)
        assert r.alpha_t == pytest.approx(b[0] / se[0], rel=1e-6, abs=1e-8)
        assert r.umd_t == pytest.approx(b[6] / se[6], rel=1e-6)


def test_rolling_fit_fails_on_repeated_dates(spark):
    rows = _monthly(40)
    rows.append((rows[5][0], rows[5][1], 0.5, *rows[5][3:]))
    df = spark.createDataFrame(rows, "crsp_fundno long, caldt date, rexcess double, "
                               + ", ".join(f"{c} double" for c in FACTORS))
    with pytest.raises(Exception, match="two monthly rows"):
        rolling.rolling_factor_ols(df).select("caldt", "alpha_hat").collect()


def _moments(x, y):
    z = np.column_stack([np.ones(len(y)), x, y])
    return mom.Moments(z.T @ z)


def test_ols_drops_aliased_terms():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    x = np.column_stack([x, x[:, 0] + 2 * x[:, 1]])
    y = 1 + x[:, 0] - x[:, 2] + rng.normal(0, 0.1, 200)
    b0, coef = mom.ols_aliased(_moments(x, y))
    assert np.isnan(coef[3]) and np.isfinite(coef[:3]).all()
    ref = np.linalg.lstsq(np.column_stack([np.ones(200), x[:, :3]]), y, rcond=None)[0]
    assert [b0, *coef[:3]] == pytest.approx(list(ref), rel=1e-9)


def test_elastic_net_meets_optimality_conditions():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 6)) * [1, 2, 0.5, 1, 3, 1]
    y = 2 + x @ [0.5, 0, -0.3, 0, 0.1, 0] + rng.normal(0, 0.5, 300)
    m = _moments(x, y)
    alpha = 0.5
    lam, b0, coef = list(mom.elastic_net_path(m, alpha, n_lambda=20))[10]
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / sd
    beta = coef * sd
    resid = (y - y.mean()) - z @ beta
    grad = z.T @ resid / len(y) - lam * (1 - alpha) / y.std() * beta
    for g, b in zip(grad, beta):
        if b != 0:
            assert g == pytest.approx(lam * alpha * np.sign(b), abs=1e-6)
        else:
            assert abs(g) <= lam * alpha + 1e-6
    assert b0 == pytest.approx(y.mean() - coef @ x.mean(axis=0))


def test_each_linear_model_beats_the_mean_on_a_planted_signal(spark):
    rng = np.random.default_rng(4)
    rows = []
    for year in range(2010, 2022):
        for fund in range(60):
            x = rng.normal(size=3)
            rows.append((fund, year, float(2 * x[0] - x[1] + rng.normal(0, 0.3)), *map(float, x)))
    df = spark.createDataFrame(rows, "crsp_fundno long, year int, alpha_ann double, "
                                     "a double, b double, c double")
    blocks = mom.yearly_moments(df, ["a", "b", "c"], "alpha_ann")
    for fitter in (forecasting.ols_fits, forecasting.enet_fits):
        fit = fitter(blocks, [2021], 3)[2021]
        test = blocks[2021]
        assert test.mse(fit.intercept, fit.coef) < 0.5 * test.mse(test.zz[0, -1] / test.n,
                                                                 np.zeros(3))


def test_folds_resume_from_committed_years(spark, scratch_dir):
    calls = []

    def predict_year(y):
        calls.append(y)
        return spark.createDataFrame([(y, 1, 0.5)], forecasting.PREDICTION_COLUMNS)

    first = forecasting.run_folds(spark, "m", predict_year, [2020, 2021], scratch_dir)
    assert first.count() == 2 and calls == [2020, 2021]
    again = forecasting.run_folds(spark, "m", predict_year, [2020, 2021, 2022], scratch_dir)
    assert again.count() == 3 and calls == [2020, 2021, 2022]


def test_writes_never_replace_earlier_output(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x int")
    sinks.write_table(df, scratch_dir, "t")
    sinks.write_table(df, scratch_dir, "t")
    runs = [p for p in os.listdir(os.path.join(scratch_dir, "t")) if p.startswith("run=")]
    assert len(runs) == 2


def test_factor_validation_rejects_repeated_dates(spark):
    raw = spark.createDataFrame([("31/01/2000", 0.1, 0.1, 0.1, 0.1, 0.1, 0.0, 0.1),
                                 ("31/1/2000", 0.2, 0.1, 0.1, 0.1, 0.1, 0.0, 0.1)],
                                "dateff string, mktrf double, smb double, hml double, rmw double, "
                                "cma double, rf double, umd double")
    with pytest.raises(ValueError, match="repeated"):
        clean.validate_factor_returns(clean.clean_factor_returns(raw))


def test_forecast_keys_must_be_unique(spark):
    raw = spark.createDataFrame([(" OLS", "2020-12-31", 1, 0.1, 0.2), ("ols", "2020-12-31", 1, 0.1, 0.3)],
                                "model string, caldt string, fundno long, actual_alpha double, "
                                "predicted_alpha double")
    with pytest.raises(ValueError, match="repeat"):
        clean.validate_unique_forecasts(clean.clean_model_forecasts(raw))


def test_monthly_cleaning_quarantines_bad_dates(spark):
    # Made-up raw rows for the test, with the file's kinds of dirty text.
    raw = spark.createDataFrame([(1, 9, "31/1/2000", " 0.5 ", "1,234.5"), (1, 9, "31/1/2000", " 0.5 ", "1,234.5"),
                                 (1, 9, "31/2/2000", "NA", "-99"), (2, 9, "29/2/2000", "R", "")],
                                "crsp_fundno long, crsp_portno long, caldt string, mret string, mtna string")
    cleaned = clean.clean_fund_returns(raw)
    rows = sorted(cleaned.rows.collect(), key=lambda r: r.crsp_fundno)
    assert [(r.crsp_fundno, r.mret, r.mtna) for r in rows] == [(1, 0.5, 1234.5), (2, None, None)]
    assert [r.caldt for r in cleaned.quarantine.collect()] == ["31/2/2000"]
