"""Forecast skill, trades and comparison with the benchmark, on small made-up cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fundlens.operators import portfolio, selection
from fundlens.plans import backtest
from tests.conftest import table_dir


def test_trades_start_from_drifted_weights(spark):
    rows = [("m", "p", 2020, f, 3) for f in (1, 2, 3)] + [("m", "p", 2021, f, 2) for f in (1, 4)]
    held = spark.createDataFrame(rows, "model string, portfolio string, evaluation_year int, fundno long, n_funds long")
    # Fund 1 doubles, fund 2 stays, fund 3 vanishes after January and is cash.
    months = [(1, 1, 1.0), (1, 12, 0.0), (2, 1, 0.0), (2, 12, 0.0), (3, 1, 0.0)]
    monthly = spark.createDataFrame([(f, dt.date(2020, m, 28), r) for f, m, r in months],
                                    "crsp_fundno long, caldt date, mret double")
    positions = portfolio.position_growth(held, monthly)
    got = {(r.evaluation_year, r.fundno): (r.weight_before, r.weight_after, r.action)
           for r in portfolio.yearly_trades(held, positions).collect()}
    third = pytest.approx(1 / 3)
    assert got == {(2020, 1): (0, third, "buy"), (2020, 2): (0, third, "buy"), (2020, 3): (0, third, "buy"),
                   (2021, 1): (pytest.approx(0.5), 0.5, "keep"), (2021, 2): (pytest.approx(0.25), 0, "sell"),
                   (2021, 4): (0, 0.5, "buy")}


def test_weights_after_trading_sum_to_one(spark):
    trades = backtest.rebalance_trades(spark, table_dir("sf0.001")).toPandas()
    sums = trades.groupby(["model", "portfolio", "evaluation_year"])[["weight_before", "weight_after"]].sum()
    assert np.allclose(sums.weight_after, 1) and (sums.weight_before <= 1 + 1e-9).all()
    later = sums[sums.index.get_level_values("evaluation_year") > 2020]
    # Only a portfolio whose every fund has vanished starts from nothing.
    assert (later.weight_before > 0).mean() > 0.9 and (trades.action == "keep").any()


def test_active_return_pairs_months(spark):
    curves = [("m", "p", dt.date(2020, k, 27), r) for k, r in ((1, 0.02), (2, 0.01), (3, None), (4, 0.05))]
    curves += [("m", "late", dt.date(2030, 1, 31), 0.1)]
    bench = [(dt.date(2020, k, 28), r) for k, r in ((1, None), (2, 0.02), (3, 0.01), (4, 0.01))]
    got = portfolio.active_return(
        spark.createDataFrame(curves, "model string, portfolio string, caldt date, portfolio_return double"),
        spark.createDataFrame(bench, "date date, qqq_return double"))
    got = {r.portfolio: tuple(r)[2:] for r in got.collect()}
    error = np.sqrt(12) * np.std([-0.01, 0.04], ddof=1)
    assert got["p"] == pytest.approx((2, 12 * 0.015, error, 0.18 / error, 0.5))
    assert got["late"] == (0, None, None, None, None)


def test_portfolios_hold_the_ranked_share(spark):
    # Eleven tied funds at ten percent keep the two with the lowest ids.
    rows = [("m", 2020, f, 0.5) for f in range(11)]
    df = spark.createDataFrame(rows, "model string, evaluation_year int, fundno long, predicted_alpha double")
    top = selection.top_fraction(selection.ranked_predictions(df)).where("portfolio = 'Top 10%'").collect()
    assert sorted(r.fundno for r in top) == [0, 1]
