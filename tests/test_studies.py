"""Persistence of alpha, luck against skill, and the cost of looking ahead."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fundlens.operators.resampling import drawn_months, fitted_alpha, refitted_alpha
from fundlens.plans import studies
from fundlens.sources.raw import FACTOR_COLUMNS


def test_decile_moves_agree_with_pandas(spark):
    rng = np.random.default_rng(3)
    # Many ties, funds that pause a year, and missing values.
    rows = [(fund, year, None if rng.random() < 0.1 else float(rng.integers(-9, 9)) / 100)
            for fund in range(37) for year in range(2001, 2006) if rng.random() < 0.8]
    df = pd.DataFrame(rows, columns=["fund", "year", "alpha"]).dropna()
    df = df.sort_values(["year", "alpha", "fund"], ascending=[True, False, True])
    place, size = df.groupby("year").cumcount(), df.groupby("year")["fund"].transform("size")
    df["decile"] = 1 + 10 * place // size
    later = df.assign(year=df.year - 1).rename(columns={"decile": "next", "alpha": "next_alpha"})
    pairs = df[df.year < df.year.max()].merge(later, on=["fund", "year"], how="left")
    expected = {(d, None if np.isnan(n) else int(n)): (len(g), g.next_alpha.mean())
                for (d, n), g in pairs.groupby(["decile", "next"], dropna=False)}

    table = spark.createDataFrame(rows, "crsp_fundno long, year int, alpha_ann double")
    got = studies.decile_moves(table).collect()
    assert len(got) == len(expected)
    for r in got:
        n, mean = expected[r.decile, r.next_decile]
        assert r.n == n and r.share == pytest.approx(n / (pairs.decile == r.decile).sum())
        assert (r.mean_next_alpha is None) == (r.next_decile is None)
        assert r.mean_next_alpha is None or r.mean_next_alpha == pytest.approx(mean)
    assert studies.decile_moves(table.limit(0)).count() == 0


def plain_t(x, y):
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ coef
    error = np.sqrt(left @ left / (len(y) - x.shape[1]) * np.linalg.inv(x.T @ x)[0, 0])
    return coef[0] / error, coef[0]


def test_refits_equal_fits_to_repeated_rows():
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(50), rng.normal(0, 0.04, (50, 6))])
    y = 0.002 + x[:, 1:] @ rng.normal(0, 1, 6) + rng.normal(0, 0.01, 50)
    t, left = fitted_alpha(x, y)
    expected, alpha = plain_t(x, y)
    assert t == pytest.approx(expected, rel=1e-9)
    counts = drawn_months(60, 30, 7)[:, :50]
    for got, n in zip(refitted_alpha(x, left, counts), counts, strict=True):
        if n.sum() < 36:
            assert np.isnan(got)
        else:
            assert got == pytest.approx(plain_t(np.repeat(x, n, axis=0), np.repeat(y - alpha, n))[0], rel=1e-7)


def test_fits_without_an_answer_are_left_out():
    x = np.column_stack([np.ones(40), np.random.default_rng(5).normal(0, 0.04, (40, 6))])
    assert np.isnan(fitted_alpha(x, x @ np.arange(7.0))[0])
    x[:, 3] = 2 * x[:, 2]
    assert np.isnan(fitted_alpha(x, np.arange(40.0) ** 2)[0])


def test_planted_skill_stands_out(spark):
    rng = np.random.default_rng(6)
    months = [dt.date(2000 + i // 12, i % 12 + 1, 28) for i in range(72)]
    factors = rng.normal(0, 0.04, (72, 6))
    rows, actual = [], []
    for fund in range(60):
        first = 40 if fund == 59 else int(rng.integers(0, 30))
        y = (0.01 if fund < 6 else 0.0) + factors @ rng.normal(0.5, 0.2, 6) + rng.normal(0, 0.01, 72)
        rows += [(fund, months[i], float(y[i]), *map(float, factors[i])) for i in range(first, 72)]
        if first < 37:
            actual.append(plain_t(np.column_stack([np.ones(72), factors])[first:], y[first:])[0])
    rows.append((3, dt.date(2010, 1, 28), None, *[0.0] * 6))
    table = spark.createDataFrame(rows, "crsp_fundno long, caldt date, rexcess double, "
                                  + ", ".join(f"{c} double" for c in FACTOR_COLUMNS))
    got = {r.percentile: r for r in studies.skill_table(table, runs=200).collect()}
    assert sorted(got) == studies.PERCENTILES
    for p, r in got.items():
        assert r.n_funds == len(actual) == 59
        assert r.actual_t == pytest.approx(np.quantile(actual, p / 100), rel=1e-8)
    assert got[95].share_below == 1 and got[95].simulated_t < 3 < got[95].actual_t
    assert abs(got[50].simulated_t) < 0.3
    again = {r.percentile: r for r in studies.skill_table(table.repartition(3), runs=200).collect()}
    assert all(again[p].simulated_t == pytest.approx(got[p].simulated_t, abs=1e-9) for p in got)
    assert studies.skill_table(table.limit(0), runs=5).count() == 0


def test_funds_that_close_are_investable_but_not_kept(spark):
    d = dt.date
    monthly = spark.createDataFrame(
        [(1, d(2005, 1, 31), 0.1), (1, d(2005, 2, 28), 0.1), (2, d(2005, 1, 31), -0.5), (2, d(2005, 2, 28), None),
         (3, d(2005, 2, 28), 0.9), (4, d(2005, 1, 31), 0.9), (2, d(2006, 1, 31), 0.2)],
        "crsp_fundno long, caldt date, mret double")
    annual = spark.createDataFrame(
        [(1, d(2004, 12, 31)), (1, d(2004, 6, 30)), (2, d(2004, 12, 31)), (3, d(2004, 12, 31)), (2, d(2005, 12, 31))],
        "crsp_fundno long, caldt date")
    panel = spark.createDataFrame([(1, d(2005, 12, 31)), (1, d(2005, 6, 30)), (3, d(2005, 12, 31))],
                                  "crsp_fundno long, caldt date")
    first, second = studies.kept_against_investable(monthly, annual, panel).orderBy("year").collect()
    assert (first.year, first.n_investable, first.n_kept) == (2005, 2, 1)
    assert [first.return_investable, first.return_kept, first.gap] == pytest.approx([-0.145, 0.21, 0.355])
    assert (second.n_investable, second.n_kept, second.return_kept, second.gap) == (1, 0, None, None)
