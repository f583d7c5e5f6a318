"""Portfolio evaluation jobs: forecasts to holdings, equity curves, benchmark
curve and the metrics table of every model.

All models and portfolios run in one plan keyed by ``(model, portfolio)``:
ranking happens once per model-year, positions walk over one row per
fund-year, and equity compounds per curve.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import portfolio as pf
from fundlens.operators import selection as sel
from fundlens.operators import series as ser
from fundlens.session import fresh_run_id, materialize
from fundlens.sources import sinks
from fundlens.sources.clean import (clean_factor_returns, clean_index_prices,
                                    clean_model_forecasts, monthly_rows)
from fundlens.sources.raw import FACTOR_COLUMNS, read_raw

log = logging.getLogger(__name__)
BENCHMARK_SERIES = "QQQ"
# Column-name stem of each portfolio in the side-by-side curve table.
PORTFOLIO_STEMS = {"Top 5%": "top_5", "Top 10%": "top_10", "Top 25%": "top_25",
                   "Top 50%": "top_50", "All Funds": "all_funds"}


def forecasts_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_model_forecasts(read_raw(spark, source_dir, "model_forecasts"))


def monthly_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_rows(read_raw(spark, source_dir, "fund_returns")).drop("crsp_portno")


def factors_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_factor_returns(read_raw(spark, source_dir, "factor_returns"))


def prices_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_index_prices(read_raw(spark, source_dir, "index_prices"))


def selections(forecasts: DataFrame) -> DataFrame:
    return sel.top_fraction(sel.ranked_predictions(forecasts))


def universe(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    return sel.january_universe(selections(forecasts), monthly)


def equity_curves(forecasts: DataFrame, monthly: DataFrame, **kw) -> DataFrame:
    positions = pf.position_growth(universe(forecasts, monthly), monthly)
    return pf.portfolio_equity(positions, **kw)


def benchmark_curve(prices: DataFrame) -> DataFrame:
    return pf.buy_hold_equity(prices)


def series_table(curves: DataFrame, bench: DataFrame) -> DataFrame:
    """Long table ``model, series, caldt, equity, ret``; the benchmark has a null model."""
    ports = curves.select("model", F.col("portfolio").alias("series"), "caldt",
                          F.col("portfolio_equity").alias("equity"),
                          F.col("portfolio_return").alias("ret"))
    qqq = bench.select(F.lit(None).cast("string").alias("model"),
                       F.lit(BENCHMARK_SERIES).alias("series"), F.col("date").alias("caldt"),
                       "equity", F.col("qqq_return").alias("ret"))
    return ports.unionByName(qqq)


def with_excess(series: DataFrame, factors: DataFrame) -> DataFrame:
    """Attach the month's factors on the exact date and ``rexcess = ret - rf``.

    The factor table has one row per month of the calendar (bounded size).
    """
    return (series.join(F.broadcast(factors), "caldt", "left")
            .withColumn("rexcess", F.col("ret") - F.col("rf")))


def regressions(curves: DataFrame, factors: DataFrame) -> DataFrame:
    rows = with_excess(curves.select("model", "portfolio", "caldt",
                                     F.col("portfolio_return").alias("ret")), factors)
    return ser.factor_regressions(rows, ["model", "portfolio"])


def metrics_table(curves: DataFrame, bench: DataFrame, factors: DataFrame) -> DataFrame:
    """The per-model metrics of the five portfolios and the benchmark."""
    keys = ["model", "series"]
    # The benchmark has no model; a name lets its measures be joined like the others'.
    series = series_table(curves, bench).fillna({"model": BENCHMARK_SERIES})
    cum = pf.cumulative_return(series, keys, "ret")
    mdd = pf.max_drawdown(series, keys)
    shp = pf.sharpe_ratio(with_excess(series, factors), keys)
    perf = cum.join(mdd, keys, "left").join(shp.drop("n"), keys, "left")
    alpha = (ser.coefficient_table(regressions(curves, factors), ["model", "portfolio"], hac=True)
             .where(F.col("term_i") == "intercept")
             .select("model", F.col("portfolio").alias("series"), "estimate", "se", "p"))
    ports = perf.where(F.col("series") != BENCHMARK_SERIES).join(alpha, keys, "left")

    def beats(level):
        return F.when((F.col("estimate") > 0) & (F.col("p") < level), 1).otherwise(0)

    port_rows = ports.select(
        "model", F.col("series").alias("Portfolio"),
        F.bround("cumulative_return", 4).alias("Cumulative_Return"),
        F.bround("max_drawdown", 4).alias("Max_Drawdown"),
        F.bround("sharpe", 3).alias("Annualised_Sharpe_Ratio"),
        F.bround(12.0 * F.col("estimate"), 4).alias("Alpha_Intercept_Annualised"),
        F.bround(12.0 * F.col("se"), 4).alias("Alpha_SE_Annualised"),
        F.bround("p", 4).alias("Alpha_p_value"),
        beats(0.05).cast("int").alias("Beats_Benchmark_5pct"),
        beats(0.10).cast("int").alias("Beats_Benchmark_10pct"))
    # The benchmark row is model independent: one row, repeated for each model.
    models = curves.select("model").distinct().withColumn("_one", F.lit(1))
    qqq = (perf.where(F.col("series") == BENCHMARK_SERIES).drop("model")
           .withColumn("_one", F.lit(1)))
    qqq_rows = models.join(F.broadcast(qqq), "_one").select(
        "model", F.col("series").alias("Portfolio"),
        F.bround("cumulative_return", 4).alias("Cumulative_Return"),
        F.bround("max_drawdown", 4).alias("Max_Drawdown"),
        F.bround("sharpe", 3).alias("Annualised_Sharpe_Ratio"),
        F.lit(None).cast("double").alias("Alpha_Intercept_Annualised"),
        F.lit(None).cast("double").alias("Alpha_SE_Annualised"),
        F.lit(None).cast("double").alias("Alpha_p_value"),
        F.lit(None).cast("int").alias("Beats_Benchmark_5pct"),
        F.lit(None).cast("int").alias("Beats_Benchmark_10pct"))
    return port_rows.unionByName(qqq_rows)


# ---------------------------------------------------------------- jobs

def ranked_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts ranked within each model and evaluation year, best first."""
    return sel.ranked_predictions(forecasts_of(spark, source_dir))


def top_fraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funds selected per model, portfolio and year."""
    return selections(forecasts_of(spark, source_dir))


def january_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected funds investable in January of the evaluation year, with counts."""
    return universe(forecasts_of(spark, source_dir), monthly_of(spark, source_dir))


def holdings_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly returns in the evaluation year of every selected fund."""
    return sel.holdings_returns(selections(forecasts_of(spark, source_dir)),
                                monthly_of(spark, source_dir))


def position_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of each equally weighted position per grid date, fees included."""
    monthly = monthly_of(spark, source_dir)
    return pf.position_growth(universe(forecasts_of(spark, source_dir), monthly), monthly)


def portfolio_equity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly equity and return of every model's portfolios, 2020 to 2025."""
    return equity_curves(forecasts_of(spark, source_dir), monthly_of(spark, source_dir))


def month_end_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last available benchmark price of each calendar month."""
    return pf.month_end_price(prices_of(spark, source_dir)).select("month", "date", "price")


def buy_hold_equity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark buy-and-hold equity from 2 January 2020, no fees."""
    return benchmark_curve(prices_of(spark, source_dir)).select("date", "equity", "qqq_return")


def _curves_and_bench(spark, source_dir):
    """Equity curves and benchmark curve, materialised once when a checkpoint
    folder is configured because every metric reads them."""
    curves = equity_curves(forecasts_of(spark, source_dir), monthly_of(spark, source_dir))
    return materialize(curves), materialize(benchmark_curve(prices_of(spark, source_dir)))


def align_curves(spark: SparkSession, source_dir: str, model: str = "ols") -> DataFrame:
    """Benchmark and one model's portfolio curves side by side by date, with factors."""
    curves, bench = _curves_and_bench(spark, source_dir)
    mine = curves.where(F.col("model") == model)
    wide = mine.groupBy("caldt").pivot("portfolio", list(PORTFOLIO_STEMS)).agg(
        F.first("portfolio_equity").alias("equity"), F.first("portfolio_return").alias("ret"))
    renames = {}
    for label, stem in PORTFOLIO_STEMS.items():
        renames[f"{label}_equity"] = f"{stem}_equity"
        renames[f"{label}_ret"] = f"{stem}_return"
    wide = wide.withColumnsRenamed(renames)
    qqq = bench.select(F.col("date").alias("caldt"), F.col("equity").alias("qqq_equity"),
                       "qqq_return")
    both = wide.join(qqq, "caldt", "full")
    with_f = both.join(F.broadcast(factors_of(spark, source_dir)), "caldt", "left")
    return with_f.select(
        "caldt", "top_5_equity", "top_10_equity", "top_25_equity", "top_50_equity",
        "all_funds_equity", "qqq_equity", "top_10_return", "qqq_return", "rf",
        (F.col("top_10_return") - F.col("rf")).alias("top_10_rexcess"),
        (F.col("qqq_return") - F.col("rf")).alias("qqq_rexcess"))


def period_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-on-month return of each portfolio and the benchmark from equity."""
    curves, bench = _curves_and_bench(spark, source_dir)
    series = series_table(curves, bench)
    return pf.period_return(series, ["model", "series"]).select(
        "model", "series", "caldt", "equity", "period_return")


def max_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each curve."""
    curves, bench = _curves_and_bench(spark, source_dir)
    return pf.max_drawdown(series_table(curves, bench), ["model", "series"])


def cumulative_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compounded total return of each curve over the evaluation period."""
    curves, bench = _curves_and_bench(spark, source_dir)
    return pf.cumulative_return(series_table(curves, bench), ["model", "series"], "ret")


def sharpe_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualised Sharpe ratio of each curve from monthly excess returns."""
    curves, bench = _curves_and_bench(spark, source_dir)
    series = with_excess(series_table(curves, bench), factors_of(spark, source_dir))
    return pf.sharpe_ratio(series, ["model", "series"])


def _regressions(spark, source_dir):
    curves = equity_curves(forecasts_of(spark, source_dir), monthly_of(spark, source_dir))
    return regressions(curves, factors_of(spark, source_dir))


def factor_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-factor regression of each portfolio's excess return, classical SEs."""
    tab = ser.coefficient_table(_regressions(spark, source_dir), ["model", "portfolio"], hac=False)
    return tab.select("model", "portfolio", F.col("term_i").alias("term"), "estimate", "se", "t",
                      "p", "n")


def newey_west(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newey-West (lag 12) covariance of each portfolio's factor regression."""
    return _regressions(spark, source_dir).select("model", "portfolio", "term_i", "term_j", "cov")


def coef_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient tests of each portfolio's regression with the HAC covariance."""
    tab = ser.coefficient_table(_regressions(spark, source_dir), ["model", "portfolio"], hac=True)
    return tab.select("model", "portfolio", F.col("term_i").alias("term"), "estimate", "se", "t",
                      "p")


def portfolio_metrics(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Metrics table of the five portfolios and the benchmark, per model, written as a table."""
    curves, bench = _curves_and_bench(spark, source_dir)
    metrics = metrics_table(curves, bench, factors_of(spark, source_dir))
    return sinks.write_table(metrics, output_dir, "portfolio_metrics")


def benchmark_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active return, tracking error and information ratio of each portfolio against the index."""
    curves, bench = _curves_and_bench(spark, source_dir)
    return pf.active_return(curves, bench)


def rebalance_trades(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Yearly trade list of every model's portfolios, written as a table."""
    monthly = monthly_of(spark, source_dir)
    held = materialize(universe(forecasts_of(spark, source_dir), monthly))
    return sinks.write_table(pf.yearly_trades(held, pf.position_growth(held, monthly)), output_dir,
                             "rebalance_trades")


def portfolio_backtest(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Whole evaluation job.

    Writes the selected holdings, the monthly equity curves, the benchmark
    curve and the metrics table (when an output folder is configured) and
    returns the metrics table. Without an output folder the intermediate
    tables are materialised under the checkpoint folder instead, since the
    metrics read each of them several times.
    """
    return backtest_forecasts(forecasts_of(spark, source_dir), source_dir, output_dir)


def backtest_forecasts(forecasts: DataFrame, source_dir: str, output_dir: str | None = None,
                       run: str | None = None) -> DataFrame:
    """The evaluation of :func:`portfolio_backtest` for any table of forecasts."""
    spark = forecasts.sparkSession
    monthly = monthly_of(spark, source_dir)
    run = run or fresh_run_id()
    keep = sinks.write_table if sinks.resolve_output_dir(spark, output_dir) else (
        lambda df, *_, **__: materialize(df))
    chosen = keep(universe(forecasts, monthly), output_dir, "holdings", run_id=run)
    positions = pf.position_growth(chosen.select("model", "portfolio", "evaluation_year",
                                                 "fundno"), monthly)
    curves = keep(pf.portfolio_equity(positions), output_dir, "equity_curves", run_id=run)
    bench = keep(benchmark_curve(prices_of(spark, source_dir)), output_dir, "benchmark_curve",
                 run_id=run)
    metrics = metrics_table(curves, bench, factors_of(spark, source_dir))
    return sinks.write_table(metrics, output_dir, "portfolio_metrics", run_id=run)
