"""Small exact cases for the edge semantics of the operators."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundlens.operators import fees, portfolio as pf, screens, selection as sel
from fundlens.operators.quantiles import exact_quantiles

D = dt.date


def test_portfolio_worked_example(spark):
    monthly = spark.createDataFrame([
        (1, D(2020, 1, 31), 0.10), (2, D(2020, 1, 31), -0.10),
        (1, D(2020, 2, 28), None), (3, D(2020, 2, 28), 0.90),
        (1, D(2020, 12, 31), 0.10), (2, D(2020, 12, 31), 0.50),
        (1, D(2021, 1, 29), 0.00),
    ], "crsp_fundno long, caldt date, mret double")
    universe = spark.createDataFrame([
        ("m", "p", 2020, 1), ("m", "p", 2020, 2), ("m", "p", 2021, 1),
    ], "model string, portfolio string, evaluation_year int, fundno long")
    positions = pf.position_growth(universe, monthly)
    curve = pf.portfolio_equity(positions, start_year=None, end_year=None).orderBy("caldt").collect()
    equity = [r.portfolio_equity for r in curve]
    returns = [r.portfolio_return for r in curve]
    assert equity == pytest.approx([0.99, 0.985545, 1.0340055, 1.023665445], rel=1e-12)
    assert returns == pytest.approx([-0.01, -0.0045, 0.0491712707, -0.01], rel=1e-9)
    series = spark.createDataFrame([("p", r.caldt, r.portfolio_equity, r.portfolio_return)
                                    for r in curve], "series string, caldt date, equity double, ret double")
    cum = pf.cumulative_return(series, ["series"], "ret").first().cumulative_return
    mdd = pf.max_drawdown(series, ["series"]).first().max_drawdown
    assert cum == pytest.approx(0.023665445, rel=1e-9)
    assert mdd == pytest.approx(-0.01, rel=1e-9)


def test_winsorizing_quantiles(spark):
    df = spark.createDataFrame([(1, v) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]],
                               "g int, v double")
    q = exact_quantiles(df, ["g"], "v", [0.01, 0.99]).first()
    assert q.q0 == pytest.approx(1.04) and q.q1 == pytest.approx(96.16)


def test_exact_quantiles_band_path_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.standard_normal(3000), 2)  # rounding creates many ties
    df = spark.createDataFrame([(1, float(v)) for v in values], "g int, v double")
    q = exact_quantiles(df, ["g"], "v", [0.01, 0.5, 0.99], accuracy=40).first()
    expected = np.quantile(values, [0.01, 0.5, 0.99])
    assert [q.q0, q.q1, q.q2] == pytest.approx(list(expected), rel=1e-12)


def test_top_fraction_ties_keep_lowest_ids(spark):
    fc = spark.createDataFrame([("m", 2020, 100 + i, 0.5) for i in range(11)],
                               "model string, evaluation_year int, fundno long, predicted_alpha double")
    chosen = sel.top_fraction(sel.ranked_predictions(fc)).where(F.col("portfolio") == "Top 10%")
    assert sorted(r.fundno for r in chosen.collect()) == [100, 101]


def test_screens(spark):
    reports = spark.createDataFrame([
        (1, D(2020, 12, 1), D(2017, 12, 20), None, 5.0, None, None, 120.0, None),
        (2, D(2020, 12, 1), D(2010, 1, 1), None, 5.0, "F", None, 65.0, 5.0),
        (3, D(2020, 12, 1), D(2010, 1, 1), None, 5.0, None, "D", -10.0, 69.0),
    ], "crsp_fundno long, caldt date, first_offer_dt date, mgr_dt date, tna_latest double, "
       "et_flag string, index_fund_flag string, per_com double, per_pref double")
    aged = {r.crsp_fundno: r.age_months for r in screens.with_age_tenure(reports).collect()}
    assert aged[1] == 36
    assert [r.crsp_fundno for r in screens.screen_age_size(reports).collect()] == [1, 2, 3]
    assert [r.crsp_fundno for r in screens.screen_active(reports).collect()] == [1]
    kept = {r.crsp_fundno: r.equity_share for r in screens.screen_equity(reports).collect()}
    assert kept == {1: 100.0, 2: 70.0}


def test_rear_load_lookup(spark):
    keys = spark.createDataFrame([(1, D(2020, 6, 30)), (2, D(2020, 6, 30))],
                                 "crsp_fundno long, caldt date")
    sched = spark.createDataFrame([
        (1, D(2019, 1, 1), D(2020, 6, 30), "C", 0.01), (1, D(2020, 1, 1), D(2020, 6, 30), "C", 0.02),
        (1, D(2019, 1, 1), D(2021, 1, 1), "D", 0.05), (1, D(2019, 1, 1), None, "C", 0.09),
    ], "crsp_fundno long, begdt date, enddt date, load_type string, rear_load double")
    looked = fees.load_in_force(keys, fees.schedule_max(fees.rear_schedules(sched), "rear_load"),
                                "rear_load")
    assert {r.crsp_fundno: r.rear_load for r in looked.collect()} == {1: 0.02, 2: 0.0}
