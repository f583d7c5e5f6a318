"""Inputs that leave nothing to divide by, odd dates, and runs on changed data."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fundlens.functions.parsing import parse_iso
from fundlens.operators import moments, rolling
from fundlens.plans import forecasting
from fundlens.plans.describe import correlation_pairs
from fundlens.sources.raw import FACTOR_COLUMNS


def test_correlation_with_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.var1, r.var2): r["corr"] for r in correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert got["a", "c"] is None and got["c", "c"] is None
    assert got["a", "b"] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1])


def test_fund_that_never_moves_keeps_its_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(1, dt.date(2000 + i // 12, i % 12 + 1, 28), 0.0, *map(float, rng.normal(size=6)))
            for i in range(40)]
    names = ", ".join(f"{x} double" for x in FACTOR_COLUMNS)
    df = spark.createDataFrame(rows, f"crsp_fundno long, caldt date, rexcess double, {names}")
    got = rolling.rolling_factor_ols(df).collect()
    assert len(got) == 40
    assert got[-1].alpha_hat == pytest.approx(0.0, abs=1e-12)


def test_iso_dates_need_no_padding(spark):
    df = spark.createDataFrame([("2020-1-5",), ("2020-01-05",), ("2020-02-31",)], "d string")
    assert [r[0] for r in df.select(parse_iso("d")).collect()] == [dt.date(2020, 1, 5)] * 2 + [None]


def test_elastic_net_agrees_with_mllib(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)) * [1, 3, 0.5]
    y = 4 * (x @ [1.0, -0.5, 0.3]) + rng.normal(size=400)
    z = np.column_stack([np.ones(400), x, y])
    (_, b0, coef), = moments.elastic_net_path(moments.Moments(z.T @ z), 0.3, lambdas=[0.4])
    df = spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, y])],
                               "a double, b double, c double, y double")
    model = LinearRegression(labelCol="y", regParam=0.4, elasticNetParam=0.3, tol=1e-10).fit(
        VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df))
    assert [*coef, b0] == pytest.approx([*model.coefficients, model.intercept], rel=0.01, abs=0.002)


def test_key_of_an_input_follows_its_content(spark):
    df = spark.range(50).withColumn("x", F.col("id") * 2)
    assert forecasting.input_key(df) == forecasting.input_key(df.repartition(7))
    assert forecasting.input_key(df) != forecasting.input_key(df.withColumn("x", F.col("id")))


def test_any_estimator_walks_forward(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [(f, y, float(x), float(3 * x)) for y in range(2015, 2026) for f, x in
            enumerate(rng.normal(size=20))]
    panel = spark.createDataFrame(rows, "crsp_fundno long, year int, a double, alpha_ann double")
    monkeypatch.setattr(forecasting, "FEATURES", ["a"])
    monkeypatch.setattr(forecasting, "standardized_panel", lambda *_: panel)
    got = forecasting.walk_forward(spark, "", LinearRegression()).collect()
    assert len(got) == 6 * 20 and sum(r.in_top_decile for r in got) == 6 * 2
    truth = {(r[1], r[0]): r[3] for r in rows}
    assert all(r.predicted_alpha == pytest.approx(truth[r.evaluation_year, r.crsp_fundno], abs=1e-6)
               for r in got)
