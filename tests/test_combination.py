"""Combined forecasts and single-predictor sorts against pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from fundlens.operators.combination import combined_forecasts
from fundlens.plans import studies
from fundlens.sources.clean import clean_model_forecasts

SCHEMA = "model string, evaluation_year int, fundno long, actual_alpha double, predicted_alpha double"


def made_up_forecasts():
    """Three models over four years; one starts late, some forecasts and outcomes are missing.

    The last fund has the forecasts of the one before, so their ranks are a tie.
    """
    rng = np.random.default_rng(5)
    rows = []
    for year in range(2020, 2024):
        for fund in range(34):
            actual = None if rng.random() < 0.1 else float(rng.normal())
            for k, model in enumerate(["a", "b", "c"]):
                if (model == "c" and year < 2021) or rng.random() < 0.1:
                    continue
                guess = None if rng.random() < 0.1 else float(rng.normal() * (k + 1))
                rows.append((model, year, fund, actual, guess))
    return rows + [(m, y, 34, a, p) for m, y, f, a, p in rows if f == 33]


def plain_combination(rows):
    df = pd.DataFrame(rows, columns=["model", "year", "fund", "actual", "guess"]).astype(
        {"actual": float, "guess": float}).dropna(subset=["guess"])
    df["error"] = (df.actual - df.guess) ** 2
    out = {}
    for year, now in df.groupby("year"):
        mse = df[df.year < year].groupby("model").error.mean().reindex(now.model.unique())
        weights = 1 / mse if (mse > 0).all() else mse * 0 + 1
        if weights.isna().any():
            weights[:] = 1.0
        funds = [(f, len(g), np.average(g.guess, weights=weights[g.model]), g.guess.std())
                 for f, g in now.groupby("fund")]
        funds.sort(key=lambda x: (-x[2], x[0]))
        for i, (fund, n, mean, spread) in enumerate(funds):
            out[year, fund] = (n, mean, spread, i + 1, i + 1 <= np.ceil(0.1 * len(funds)))
    return out


def test_combined_forecasts_agree_with_pandas(spark):
    rows = made_up_forecasts()
    expected = plain_combination(rows)
    got = combined_forecasts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.evaluation_year, r.crsp_fundno) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        n, mean, spread, rank, selected = expected[r.evaluation_year, r.crsp_fundno]
        assert (r.n_models, r["rank"], r.selected) == (n, rank, selected)
        assert r.predicted_alpha == pytest.approx(mean)
        assert r.disagreement == (None if n == 1 else pytest.approx(spread))


def test_no_forecast_depends_on_later_outcomes(spark):
    rows = made_up_forecasts()
    changed = [(m, y, f, 99.0 if y >= 2022 else a, p) for m, y, f, a, p in rows]
    before, after = [{(r.evaluation_year, r.crsp_fundno): r.predicted_alpha for r in combined_forecasts(
        spark.createDataFrame(x, SCHEMA)).where("evaluation_year <= 2022").collect()} for x in (rows, changed)]
    assert before == after


def test_an_exact_model_does_not_take_all_weight(spark):
    rows = [("a", y, 1, 0.5, 0.5) for y in (2020, 2021)] + [("b", y, 1, 0.5, 0.1) for y in (2020, 2021)]
    got = combined_forecasts(spark.createDataFrame(rows, SCHEMA)).where("evaluation_year = 2021").first()
    assert got.predicted_alpha == pytest.approx(0.3)
    assert combined_forecasts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_predictor_sorts_agree_with_pandas(spark):
    rng = np.random.default_rng(6)
    rows = [(fund, f"{year}-12-31", float(rng.normal()), None if rng.random() < 0.2 else float(rng.integers(0, 9)))
            for fund in range(43) for year in range(2004, 2009)]
    panel = spark.createDataFrame(rows, "crsp_fundno long, d string, alpha_ann double, size double").selectExpr(
        "crsp_fundno", "date(d) as caldt", "alpha_ann", "size", "exp(size) as grown", "double(null) as none",
        "1.0 as same")
    df = pd.DataFrame(rows, columns=["fund", "date", "alpha", "size"]).dropna()
    ends = []
    for _, g in df.sort_values(["size", "fund"], ascending=[False, True]).groupby("date"):
        k = int(np.ceil(0.1 * len(g)))
        ends.append((g.alpha[:k].mean(), g.alpha[-k:].mean()))
    top, bottom = np.array(ends).T
    got = {r.predictor: r for r in studies.sorted_alphas(panel, ["size", "grown", "none", "same"]).collect()}
    assert got["size"].n_years == 5 and got["size"].top_alpha == pytest.approx(top.mean())
    assert got["size"].bottom_alpha == pytest.approx(bottom.mean())
    assert got["size"].spread == pytest.approx((top - bottom).mean())
    assert got["size"].spread_t == pytest.approx((top - bottom).mean() * 5 ** 0.5 / (top - bottom).std(ddof=1))
    assert got["grown"][1:] == pytest.approx(got["size"][1:])
    assert tuple(got["none"])[1:] == (0, None, None, None, None)
    assert got["same"].n_years == 5
