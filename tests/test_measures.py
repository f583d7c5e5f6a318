"""Measures of funds and portfolios against values worked out from their definitions."""

import datetime as dt
from statistics import NormalDist

import duckdb
import numpy as np
import pytest

from fundlens.operators import panel, portfolio, rolling
from fundlens.operators.lasso import plug_in_lasso
from fundlens.plans import features, fees
from fundlens.sources.raw import FACTOR_COLUMNS
from tests.conftest import table_dir

D = dt.date


def test_realised_alpha_keeps_the_intercept(spark):
    # Betas of 1, 0.5 and 0, and a fund-month without a fit.
    names = ["rexcess", *FACTOR_COLUMNS, *[f"{x}_b" for x in FACTOR_COLUMNS]]
    rows = [(0.05, 0.02, 0.01, -0.01, 0.0, 0.03, 0.04, 1.0, 0.5, 0.0, 2.0, 0.0, -0.5),
            (0.05, *[0.01] * 6, *[None] * 6)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))
    got = [r.alpha_realized for r in rolling.with_realized_alpha(df).collect()]
    assert got[0] == pytest.approx(0.05 - 0.02 - 0.005 + 0.02) and got[1] is None


def test_years_need_ten_months_and_december_closes_them(spark):
    rows = [(1, D(2010, m, 28), 0.01 * m, float(m)) for m in range(1, 11)]
    rows += [(2, D(2010, m, 28), 0.01 if m > 3 else None, float(m)) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "crsp_fundno long, caldt date, a double, alpha_t double")
    got = {r.crsp_fundno: (r.n, r.alpha_ann) for r in rolling.annualize(df, "a", "alpha_ann").collect()}
    assert got[1] == (10, pytest.approx(12 * 0.055)) and got[2] == (9, None)
    snapshot = {r.crsp_fundno: r.alpha_t for r in rolling.december_snapshot(df, ["alpha_t"]).collect()}
    assert snapshot == {1: None, 2: 12.0}


def test_value_added_of_a_month_with_two_reports(spark):
    monthly = spark.createDataFrame(
        [(1, D(2010, 1, 31), 100.0, 0.01), (1, D(2010, 2, 28), 200.0, 0.02), (1, D(2011, 1, 31), 300.0, 0.03)],
        "crsp_fundno long, caldt date, mtna double, alpha_realized double")
    reports = spark.createDataFrame([(1, D(2010, 12, 31), 0.024), (1, D(2010, 6, 30), 0.012)],
                                    "crsp_fundno long, caldt date, exp_ratio double")
    table = rolling.with_value_added(monthly.join(rolling.reports_by_fund(reports), "crsp_fundno", "left"))
    got = [(r.caldt, r.report_dt, r.value_added) for r in
           rolling.explode_value_added(table).orderBy("caldt", "report_dt").collect()]
    june, december = D(2010, 6, 30), D(2010, 12, 31)
    # The second report of a month follows a row of the same month, so its own assets count.
    assert got == [(D(2010, 1, 31), june, None), (D(2010, 1, 31), december, pytest.approx(0.012 * 100)),
                   (D(2010, 2, 28), june, pytest.approx(0.021 * 100)),
                   (D(2010, 2, 28), december, pytest.approx(0.022 * 200)), (D(2011, 1, 31), None, None)]


def test_every_report_of_a_year_shares_its_measures(spark):
    wanted = [c for c in panel.ANNUAL_COLUMNS if c not in ("crsp_fundno", "caldt", "year")]
    own = ["age_months", "manager_tenure", "tna_latest", "turn_ratio", "exp_ratio"]
    reports = spark.createDataFrame(
        [(1, D(2010, 6, 30), *[1.0] * 5), (1, D(2010, 12, 31), *[2.0] * 5), (2, D(2010, 12, 31), *[3.0] * 5)],
        "crsp_fundno long, caldt date, " + ", ".join(f"{c} double" for c in own))
    shared = [c for c in wanted if c not in own]
    measures = spark.createDataFrame([(1, 2010, *[0.5] * len(shared)), (2, 2011, *[0.7] * len(shared))],
                                     "crsp_fundno long, year int, " + ", ".join(f"{c} double" for c in shared))
    got = panel.assemble_annual(reports, measures).orderBy("crsp_fundno", "caldt").collect()
    assert [(r.crsp_fundno, r.year, r.exp_ratio, r.alpha_ann, r.r2) for r in got] == [
        (1, 2010, 1.0, 0.5, 0.5), (1, 2010, 2.0, 0.5, 0.5), (2, 2010, 3.0, None, None)]


def t_tail(t, df):
    """Two-sided probability of Student's t by summing its density."""
    x = np.linspace(0, abs(t), 200_001)
    density = (1 + x * x / df) ** (-(df + 1) / 2)
    whole = np.linspace(0, 2000, 2_000_001)
    return 1 - np.trapezoid(density, x) / np.trapezoid((1 + whole * whole / df) ** (-(df + 1) / 2), whole)


def test_sharpe_ratio_needs_two_different_months(spark):
    df = spark.createDataFrame([("a", 0.01), ("a", 0.03), ("a", None), ("b", 0.01), ("c", 0.5), ("c", 0.5)],
                               "series string, rexcess double")
    got = {r.series: (r.n, r.sharpe) for r in portfolio.sharpe_ratio(df, ["series"]).collect()}
    assert got == {"a": (2, pytest.approx(12 ** 0.5 * 0.02 / 0.0002 ** 0.5)), "b": (1, None), "c": (2, None)}


def test_lasso_meets_the_conditions_of_its_penalty(spark):
    rng = np.random.default_rng(10)
    n, p = 600, 12
    x = rng.normal(0, 1, (n, p))
    y = 0.3 + 0.8 * x[:, 2] - 0.5 * x[:, 7] + rng.normal(0, 0.5, n)
    terms = [f"x{i}" for i in range(p)]
    df = spark.createDataFrame(np.column_stack([x, y]).tolist(), ", ".join(f"{c} double" for c in [*terms, "y"]))
    intercept, coef = plug_in_lasso(df, terms, "y")
    assert intercept == pytest.approx(np.mean(y) - coef @ x.mean(axis=0))
    centred = x - x.mean(axis=0)
    plain = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    # Both planted terms are found and shrunk; a weak penalty may let a little noise through.
    assert 0.7 < coef[2] < plain[2] and plain[7] < coef[7] < -0.4
    assert np.abs(np.delete(coef, [2, 7])).max() < 0.05
    left = y - intercept - x @ coef
    quantile = NormalDist().inv_cdf(1 - 0.1 / np.log(n) / (2 * p))
    bound = 0.5 * np.sqrt(n) * quantile * np.sqrt((centred ** 2 * left[:, None] ** 2).mean(axis=0))
    slope = centred.T @ left
    chosen = coef != 0
    assert slope[chosen] == pytest.approx((bound * np.sign(coef))[chosen], rel=1e-3)
    assert (np.abs(slope)[~chosen] <= bound[~chosen]).all() and not chosen.all()


def test_yearly_fees_cover_every_panel_row(spark):
    folder = table_dir("sf0.001")
    rows = features.build_model_panel(spark, folder).select("crsp_fundno", "caldt").toPandas()
    loads = duckdb.connect()
    loads.register("panel", rows)
    expected = loads.sql(f"""
        SELECT year(CAST(caldt AS DATE)),
               avg(coalesce((SELECT max(front_load) FROM '{folder}/front_loads.parquet' f
                    WHERE f.crsp_fundno = p.crsp_fundno AND p.caldt BETWEEN CAST(begdt AS DATE) AND CAST(enddt AS DATE)), 0)),
               avg(coalesce((SELECT max(rear_load) FROM '{folder}/rear_loads.parquet' r
                    WHERE r.crsp_fundno = p.crsp_fundno AND load_type = 'C'
                      AND p.caldt BETWEEN CAST(begdt AS DATE) AND CAST(enddt AS DATE)), 0))
        FROM panel p GROUP BY 1 ORDER BY 1""").fetchall()
    got = [tuple(r) for r in fees.fee_schedule_by_year(spark, folder).orderBy("year").collect()]
    assert sum(r[1] for r in got) > 0 and len(got) == len(expected)
    for a, b in zip(got, expected, strict=True):
        assert a == (b[0], pytest.approx(b[1]), pytest.approx(b[2]))
