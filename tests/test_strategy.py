"""Whole research runs, the picks for next year, input checks and exact ranks."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.operators import moments
from fundlens.operators.panel import ANNUAL_COLUMNS, PREDICTOR_BASES, lag_predictors, numeric_predictors
from fundlens.operators.ranking import ranked_within
from fundlens.plans import audit, backtest
from fundlens.sources.raw import RAW_SCHEMAS, read_raw
from tests.conftest import table_dir


@pytest.mark.parametrize("slices", [1, 4, 64])
def test_ranks_of_split_groups(spark, slices):
    rng = np.random.default_rng(1)
    # Many ties, missing values and a missing group.
    rows = [(None if i % 9 == 0 else "ab"[i % 2], int(i), None if i % 7 == 0 else float(v))
            for i, v in enumerate(rng.integers(0, 12, 600) / 4)]
    df = spark.createDataFrame(rows, "g string, id long, x double").repartition(5)
    got = {r.id: (r["rank"], r.n) for r in ranked_within(df, ["g"], "x", "id", slices).collect()}
    for g in (None, "a", "b"):
        group = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        assert [got[r[1]] for r in group] == [(i + 1, len(group)) for i in range(len(group))]
    assert ranked_within(df.limit(0), ["g"], "x", "id", slices).count() == 0


def test_benchmark_row_has_its_measures(spark):
    folder = table_dir("sf0.001")
    rows = backtest.portfolio_metrics(spark, folder).where("Portfolio = 'QQQ'").collect()
    curve = [r.equity for r in backtest.buy_hold_equity(spark, folder).orderBy("date").collect()]
    equity, peak = np.array(curve), np.maximum.accumulate(curve)
    assert len(rows) == 7
    for r in rows:
        assert r.Max_Drawdown == pytest.approx(((equity - peak) / peak).min(), abs=5e-5)
        assert r.Cumulative_Return is not None and r.Annualised_Sharpe_Ratio is not None
        assert r.Alpha_p_value is None and r.Beats_Benchmark_5pct is None


def annual(spark, rows):
    """Made-up fund-years; ``rows`` give fund, date, alpha and assets, the rest is 1."""
    values = [(f, d, d.year, alpha, *[tna if c == "tna_latest" else 1.0 for c in PREDICTOR_BASES[1:]])
              for f, d, alpha, tna in rows]
    names = ["crsp_fundno", "caldt", "year", *PREDICTOR_BASES]
    types = ["long", "date", "int"] + ["double"] * len(PREDICTOR_BASES)
    return spark.createDataFrame(values, ", ".join(map(" ".join, zip(names, types, strict=True)))).select(
        *ANNUAL_COLUMNS)


def test_reports_of_one_date_follow_each_other_by_assets(spark):
    day = dt.date(2015, 6, 30)
    rows = [(1, dt.date(2016, 6, 30), 0.3, 7.0), (1, day, 0.2, 5.0), (1, day, 0.1, 3.0), (1, day, 0.4, None)]
    got = lag_predictors(annual(spark, rows)).orderBy("caldt", F.col("tna_latest_lag").asc_nulls_first()).collect()
    assert [r.tna_latest_lag for r in got] == [None, None, 3.0, 5.0]
    assert [r.alpha_ann for r in got if r.alpha_ann_lag is not None] == [0.1, 0.2, 0.3]


def write_tables(spark, folder, **tables):
    """Made-up raw tables, as CSV with their columns in reverse order; unnamed ones are empty."""
    for name, schema in RAW_SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.select(*reversed(df.columns)).write.option("header", True).option("nullValue", "NA").csv(
            f"{folder}/{name}.csv")


def test_audit_counts_faults_of_csv_tables(spark, scratch_dir):
    write_tables(
        spark, scratch_dir,
        fund_returns=[(1, 9, "31/01/2000", "0.1", "1,234.5"), (1, 9, "31/2/2000", "R", " n/a "),
                      (2, 9, "29/02/2000", "NA", None), (2, 9, "29/02/2000", "x", "5")],
        factor_returns=[("31/1/2000", 0.1, 0.1, 0.1, 0.1, 0.1, None, float("nan"))],
        front_loads=[(1, "2000-01-01", None, 0, 0.1), (7, "2000-13-01", "2001-1-1", 0, 0.1),
                     (7, "2000-01-01", "soon", 0, 0.1)])
    got = {(r.table, r.column): tuple(r)[2:] for r in audit.audit_inputs(spark, scratch_dir).collect()}
    assert len(got) == sum(len(s.fields) for s in RAW_SCHEMAS.values())
    assert got["fund_returns", "caldt"] == (4, 0, 1, 2)
    assert got["fund_returns", "mret"] == (4, 1, 2, None)
    assert got["fund_returns", "mtna"] == (4, 2, 0, None)
    assert got["factor_returns", "umd"] == got["factor_returns", "rf"] == (1, 1, 0, None)
    assert got["front_loads", "crsp_fundno"] == (3, 0, 0, 2)
    assert got["front_loads", "begdt"] == (3, 0, 1, None) and got["front_loads", "enddt"] == (3, 1, 1, None)
    assert got["index_prices", "Price"] == (0, 0, 0, None)
    row = read_raw(spark, scratch_dir, "fund_returns").where("mtna like '1,%'").first()
    assert tuple(row) == (1, 9, "31/01/2000", "0.1", "1,234.5")


def test_missing_columns_are_named_before_any_work(spark, scratch_dir):
    write_tables(spark, scratch_dir)
    broken = f"{scratch_dir}/broken"
    for name, schema in RAW_SCHEMAS.items():
        df = spark.createDataFrame([], schema)
        df.drop("mret", "smb").write.parquet(f"{broken}/{name}.parquet")
    with pytest.raises(ValueError, match="fund_returns.mret, factor_returns.smb"):
        audit.audit_inputs(spark, broken)
    with pytest.raises(ValueError, match="factor_returns.smb"):
        read_raw(spark, broken, "factor_returns")


def test_a_panel_needs_a_numeric_predictor(spark):
    panel = spark.createDataFrame([], "crsp_fundno long, year int, alpha_ann double, a string")
    with pytest.raises(ValueError, match="no numeric predictor"):
        numeric_predictors(panel)
    assert numeric_predictors(panel.withColumn("b", F.lit(1.0))) == ["b"]


def test_nearly_collinear_terms_keep_their_signal():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 500))
    x = np.column_stack([a, a + 1e-4 * b])
    z = np.column_stack([np.ones(500), x, b])
    intercept, coef = moments.ols_aliased(moments.Moments(z.T @ z))
    assert coef == pytest.approx([-1e4, 1e4], rel=1e-3) and intercept == pytest.approx(0, abs=1e-3)
