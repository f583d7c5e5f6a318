"""Assembly of the fund-year model panel and its cross-sectional z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fundlens.operators.flows import FUND

TARGET = "alpha_ann"
# The target and the 16 predictors; each is lagged one row per fund.
PREDICTOR_BASES = [
    "alpha_ann", "age_months", "manager_tenure", "tna_latest", "turn_ratio", "exp_ratio",
    "flow_ann", "flowvol_ann", "alpha_t", "mktrf_t", "smb_t", "hml_t", "rmw_t", "cma_t",
    "umd_t", "r2", "value_added_ann",
]
FEATURES = [f"{c}_lag" for c in PREDICTOR_BASES]
WARM_UP_YEARS = (2002, 2003)
# How a fund's reports follow each other; the last three decide between reports of one date.
REPORT_ORDER = ["year", "caldt", "tna_latest", "exp_ratio", "turn_ratio"]

ANNUAL_COLUMNS = ["crsp_fundno", "caldt", "year", "alpha_ann", "age_months", "manager_tenure",
                  "tna_latest", "turn_ratio", "exp_ratio", "flow_ann", "flowvol_ann", "alpha_t",
                  "mktrf_t", "smb_t", "hml_t", "rmw_t", "cma_t", "umd_t", "r2",
                  "value_added_ann"]


def assemble_annual(screened: DataFrame, *measures: DataFrame) -> DataFrame:
    """Screened reports left-joined with fund-year measures on (fund, year).

    Each measures table has one row per (fund, year) and contributes the
    annual columns it holds that earlier tables did not, so a fund-year with
    several reports yields one row per report sharing the annual values.
    """
    base = screened.withColumn("year", F.year("caldt").cast("int")).select(
        FUND, "caldt", "year", "age_months", "manager_tenure", "tna_latest", "turn_ratio",
        "exp_ratio")
    keys = [FUND, "year"]
    out, present = base, set(base.columns)
    for table in measures:
        cols = [c for c in ANNUAL_COLUMNS if c in table.columns and c not in present]
        out = out.join(table.select(*keys, *cols), keys, "left")
        present.update(cols)
    return out.select(*ANNUAL_COLUMNS)


def lag_predictors(annual: DataFrame, warm_up_years=WARM_UP_YEARS) -> DataFrame:
    """Previous row's target and predictors per fund, then drop warm-up years and null targets.

    Rows are in ``REPORT_ORDER``; lags count rows, so they reach across missing and
    screened-out years.
    """
    w = Window.partitionBy(FUND).orderBy(*REPORT_ORDER)
    lagged = annual.select(
        FUND, "caldt", "year", F.col(TARGET).cast("double").alias(TARGET),
        *[F.lag(F.col(c).cast("double")).over(w).alias(f"{c}_lag") for c in PREDICTOR_BASES])
    kept = lagged.where(~F.col("year").isin(list(warm_up_years)) & F.col(TARGET).isNotNull())
    return kept.select(FUND, "caldt", TARGET, *FEATURES)


def numeric_predictors(panel: DataFrame) -> list[str]:
    """The panel's numeric columns other than its keys and its target; fails without any."""
    numeric = [f.name for f in panel.schema.fields if isinstance(f.dataType, NumericType)
               and f.name not in (FUND, "year", "evaluation_year", TARGET)]
    if not numeric:
        raise ValueError("the model panel has no numeric predictor")
    return numeric


def zscore_within(df: DataFrame, group: str, columns: list[str],
                  suffix: str = "") -> DataFrame:
    """``(x - mean) / sd`` per ``group`` over non-null values; undefined gives 0.

    A null value, a null or zero sample deviation (constant column, single
    value) all map to 0. Group statistics are one row per group and join back
    as a broadcast chosen at run time.
    """
    stats = df.groupBy(group).agg(
        *[F.avg(c).alias(f"_mu_{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(c).alias(f"_sd_{i}") for i, c in enumerate(columns)])
    joined = df.join(stats, group, "left")
    out = {}
    for i, c in enumerate(columns):
        sd = F.col(f"_sd_{i}")
        z = F.when(F.col(c).isNotNull() & sd.isNotNull() & (sd != 0),
                   (F.col(c) - F.col(f"_mu_{i}")) / sd).otherwise(F.lit(0.0))
        out[c + suffix] = z
    drop = [f"_mu_{i}" for i in range(len(columns))] + [f"_sd_{i}" for i in range(len(columns))]
    return joined.withColumns(out).drop(*drop)


def standardize_panel(panel: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Z-score every predictor of the model panel within its calendar year."""
    with_year = panel.withColumn("_year", F.year("caldt"))
    return zscore_within(with_year, "_year", features).drop("_year").select(*panel.columns)


def poly_expand(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<c>_sq`` for each column and ``<a>_x_<b>`` for each ordered pair a before b."""
    out = {f"{c}_sq": F.col(c) * F.col(c) for c in columns}
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            out[f"{a}_x_{b}"] = F.col(a) * F.col(b)
    return df.withColumns(out)


def expanded_terms(columns: list[str]) -> list[str]:
    """Names produced by :func:`poly_expand`, originals first."""
    names = list(columns) + [f"{c}_sq" for c in columns]
    for i, a in enumerate(columns):
        names += [f"{a}_x_{b}" for b in columns[i + 1:]]
    return names
