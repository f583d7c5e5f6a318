"""Feature jobs: raw monthly returns, attribute reports and factors to the
fund-year model panel.

The heavy work happens in one pass over the monthly rows partitioned by
fund: rolling factor fits, realised alpha, flows and value added are all
window or array expressions over the same partitioning, and every annual
measure is one aggregate on (fund, year), which that partitioning already
satisfies. Only the per-date winsorising bounds need a second, small
aggregation by date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import flows as flow_ops
from fundlens.operators import panel as panel_ops
from fundlens.operators import rolling as roll_ops
from fundlens.operators import screens
from fundlens.operators.flows import DATE, FUND
from fundlens.session import materialize
from fundlens.sources import sinks
from fundlens.sources.clean import clean_factor_returns, monthly_rows, profile_rows
from fundlens.sources.raw import FACTOR_COLUMNS, read_raw


@dataclass
class Inputs:
    monthly: DataFrame   # distinct cleaned monthly rows
    reports: DataFrame   # distinct cleaned attribute reports
    factors: DataFrame   # factor returns keyed by caldt


def load_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_rows(read_raw(spark, source_dir, "fund_profile"))


def load_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    monthly = monthly_rows(read_raw(spark, source_dir, "fund_returns")).drop("crsp_portno")
    reports = load_reports(spark, source_dir)
    factors = clean_factor_returns(read_raw(spark, source_dir, "factor_returns"))
    return Inputs(monthly, reports, factors)


def fund_month_table(monthly: DataFrame, factors: DataFrame, reports: DataFrame,
                     window: int = roll_ops.WINDOW, min_obs: int = roll_ops.MIN_OBS) -> DataFrame:
    """Per fund-month: factors, excess return, rolling fit, realised alpha,
    flow and value added, computed over one fund partitioning.
    """
    rows = flow_ops.with_flows(roll_ops.attach_factors(monthly, factors))
    return value_added_table(rows, reports, window, min_obs).withColumn("year", F.year(DATE).cast("int"))


def value_added_table(rows: DataFrame, reports: DataFrame, window: int = roll_ops.WINDOW,
                      min_obs: int = roll_ops.MIN_OBS) -> DataFrame:
    """Add the rolling fit, realised alpha and value added to monthly rows with factors.

    Reports are gathered per fund and joined on the fund alone, after the windows and
    before the fits are solved, so the monthly rows are shuffled exactly once (by fund)
    and the sliding frames never buffer the report arrays.
    """
    rows = rows.withColumn("_prev_mtna", F.lag("mtna").over(Window.partitionBy(FUND).orderBy(DATE)))
    summed = roll_ops.rolling_moments(rows, window=window, min_obs=min_obs)
    with_reports = summed.join(roll_ops.reports_by_fund(reports), FUND, "left")
    return roll_ops.with_value_added(roll_ops.with_realized_alpha(roll_ops.solve_rolling(with_reports)))


def annual_measures(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """All fund-year measures in one aggregate on (fund, year).

    Flows are first winsorised with per-date bounds taken over the same rows.
    """
    wins = flow_ops.winsorize_by_date(table, accuracy=accuracy)
    n_alpha = F.count("alpha_realized")
    n_flow = F.count("flow_w")
    n_va = F.sum("va_n")
    december = F.month(DATE) == 12
    gate = roll_ops.MIN_MONTHS
    return wins.groupBy(FUND, "year").agg(
        n_alpha.alias("n_alpha"),
        F.when(n_alpha >= gate, 12.0 * F.avg("alpha_realized")).alias("alpha_ann"),
        *[F.max(F.when(december, F.col(c))).alias(c) for c in roll_ops.SNAPSHOT_COLUMNS],
        n_flow.alias("n_flow"),
        F.when(n_flow >= gate, 12.0 * F.avg("flow_w")).alias("flow_ann"),
        F.when(n_flow >= gate, F.sqrt(F.lit(12.0)) * F.stddev_samp("flow_w")).alias("flowvol_ann"),
        n_va.alias("n_va"),
        F.when(n_va >= gate, 12.0 * F.sum("va_sum") / n_va).alias("value_added_ann"),
    )


def annual_table(inputs: Inputs, accuracy: int = 10000) -> DataFrame:
    """Screened fund-year reports with every annual measure, from cleaned inputs."""
    screened = screens.screened_reports(inputs.reports)
    universe = screens.fund_universe(inputs.monthly, inputs.reports)
    table = fund_month_table(universe, inputs.factors, screened)
    measures = annual_measures(table, accuracy)
    return panel_ops.assemble_annual(screened, measures)


def model_panel_from(inputs: Inputs, accuracy: int = 10000) -> DataFrame:
    """The lagged fund-year panel from cleaned inputs (see :func:`build_model_panel`)."""
    return panel_ops.lag_predictors(annual_table(inputs, accuracy))


# ---------------------------------------------------------------- jobs

def fund_age_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund age and manager tenure in whole months for each attribute report."""
    reports = load_reports(spark, source_dir)
    return screens.with_age_tenure(reports).select(
        FUND, "caldt", "first_offer_dt", "mgr_dt", "age_months", "manager_tenure")


def screen_age_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports of funds at least three years old with at least $5m in assets."""
    reports = load_reports(spark, source_dir)
    return screens.screen_age_size(reports).select(FUND, "caldt", "age_months", "tna_latest")


def screen_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports that are neither exchange-traded nor index funds (missing flags pass)."""
    reports = load_reports(spark, source_dir)
    return screens.screen_active(reports).select(FUND, "caldt", "et_flag", "index_fund_flag")


def screen_equity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports holding at least 70 % common plus preferred stock after clamping."""
    reports = load_reports(spark, source_dir)
    return screens.screen_equity(reports).select(FUND, "caldt", "per_com", "per_pref",
                                                 "equity_share")


def fund_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole monthly history of every fund that passed all screens at least once."""
    inputs = load_inputs(spark, source_dir)
    return screens.fund_universe(inputs.monthly, inputs.reports).select(
        FUND, "caldt", "mret", "mtna")


def monthly_excess_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rows with the month's factors and the excess return over the risk-free rate."""
    inputs = load_inputs(spark, source_dir)
    return roll_ops.attach_factors(inputs.monthly, inputs.factors).select(
        FUND, "caldt", "mret", "mtna", *FACTOR_COLUMNS, "rf", "rexcess")


def fund_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net flow relative to the previous row's assets."""
    inputs = load_inputs(spark, source_dir)
    return flow_ops.with_flows(inputs.monthly).select(FUND, "caldt", "flow")


def winsorized_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flows clamped to each month's 1st and 99th percentiles across funds."""
    inputs = load_inputs(spark, source_dir)
    flows = flow_ops.with_flows(inputs.monthly).select(FUND, "caldt", "flow")
    return flow_ops.winsorize_by_date(flows).select(FUND, "caldt", "flow", "flow_w")


def annual_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualised mean and volatility of winsorised monthly flows per fund-year."""
    inputs = load_inputs(spark, source_dir)
    flows = flow_ops.with_flows(inputs.monthly).select(FUND, "caldt", "flow")
    return flow_ops.annual_flows(flow_ops.winsorize_by_date(flows))


def _fitted(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = load_inputs(spark, source_dir)
    rows = roll_ops.attach_factors(inputs.monthly, inputs.factors)
    return roll_ops.with_realized_alpha(roll_ops.rolling_factor_ols(rows))


BETA_COLUMNS = (["n_used", "alpha_hat", "alpha_t"] + [f"{x}_b" for x in FACTOR_COLUMNS]
                + [f"{x}_t" for x in FACTOR_COLUMNS] + ["r2"])


def rolling_factor_betas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fund-month six-factor fit on the 36 preceding rows."""
    return _fitted(spark, source_dir).select(FUND, "caldt", *BETA_COLUMNS)


def realized_alpha(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excess return minus this month's factors times betas from the prior 36 rows."""
    return _fitted(spark, source_dir).select(FUND, "caldt", "alpha_realized")


def annual_alpha(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualised realised alpha per fund-year, gated on ten valid months."""
    return roll_ops.annualize(_fitted(spark, source_dir), "alpha_realized", "alpha_ann")


def december_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-end t-statistics and fit of each fund, from its December row."""
    return roll_ops.december_snapshot(_fitted(spark, source_dir))


def _value_added_table(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = load_inputs(spark, source_dir)
    return value_added_table(roll_ops.attach_factors(inputs.monthly, inputs.factors), inputs.reports)


def monthly_value_added(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dollar value added per fund-month and report of the month's year."""
    return roll_ops.explode_value_added(_value_added_table(spark, source_dir))


def annual_value_added(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annualised value added per fund-year over every (month, report) pair."""
    table = _value_added_table(spark, source_dir)
    n = F.sum("va_n")
    return (table.groupBy(FUND, F.year(DATE).cast("int").alias("year"))
            .agg(n.alias("n"), F.when(n >= roll_ops.MIN_MONTHS, 12.0 * F.sum("va_sum") / n)
                 .alias("value_added_ann")))


def assemble_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Screened fund-year reports joined with every annual measure."""
    return annual_table(load_inputs(spark, source_dir)).drop("year")


def lag_predictors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund-years with the previous row's target and 16 predictors (the model panel)."""
    return model_panel_from(load_inputs(spark, source_dir))


def build_model_panel(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Whole feature job: raw tables to the lagged fund-year panel, written as a table."""
    panel = model_panel_from(load_inputs(spark, source_dir))
    return sinks.write_table(panel, output_dir, "model_panel")


def standardize_panel(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """The model panel with every predictor z-scored within its year, written as a table."""
    # Read twice: for the moments of each year and for the rows.
    panel = panel_ops.standardize_panel(materialize(model_panel_from(load_inputs(spark, source_dir))))
    return sinks.write_table(panel, output_dir, "standardized_panel")


ATTRIBUTE_COLUMNS = ["per_com", "per_pref", "turn_ratio", "exp_ratio"]


def cross_section_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund attributes standardised within each report year; undefined values are 0."""
    reports = load_reports(spark, source_dir).withColumn(
        "year", F.year("caldt").cast("int"))
    z = panel_ops.zscore_within(reports, "year", ATTRIBUTE_COLUMNS, suffix="_z")
    return z.select(FUND, "caldt", "year", *[f"{c}_z" for c in ATTRIBUTE_COLUMNS])


def poly_expand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Squares and pairwise products of the standardised attributes."""
    reports = load_reports(spark, source_dir).withColumn(
        "year", F.year("caldt").cast("int"))
    z = panel_ops.zscore_within(reports, "year", ATTRIBUTE_COLUMNS)
    expanded = panel_ops.poly_expand(z, ATTRIBUTE_COLUMNS)
    return expanded.select(FUND, "caldt", *panel_ops.expanded_terms(ATTRIBUTE_COLUMNS))
