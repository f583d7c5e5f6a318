"""Monthly fund flows, their cross-sectional winsorisation and annual moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.parsing import finite_or_null
from fundlens.operators.quantiles import exact_quantiles

FUND = "crsp_fundno"
DATE = "caldt"
WINSOR_PROBS = (0.01, 0.99)
MIN_MONTHS = 10


def fund_window():
    return Window.partitionBy(FUND).orderBy(DATE)


def guard_unique_date(value, w=None):
    """``value``, or a job failure when the fund has two rows on this date.

    The check rides on a value the caller outputs, inside the per-fund window
    it already sorts, so it costs no extra shuffle and cannot be pruned away
    while the value is used.
    """
    w = w or fund_window()
    dup = F.lag(DATE).over(w) == F.col(DATE)
    message = F.concat(F.lit("fund has two monthly rows on one date: "),
                       F.col(FUND).cast("string"), F.lit(" "), F.col(DATE).cast("string"))
    return F.when(dup, F.raise_error(message)).otherwise(value)


def with_flows(monthly: DataFrame) -> DataFrame:
    """Add ``flow = (mtna - prev * (1 + mret)) / prev``, prev = previous row's assets.

    Lags count rows, so ``prev`` reaches back across missing months. A first
    row, a null input or a non-finite ratio (zero previous assets) is null.
    """
    w = fund_window()
    prev = F.lag("mtna").over(w)
    raw = F.try_divide(F.col("mtna") - prev * (1 + F.col("mret")), prev)
    return monthly.withColumn("flow", guard_unique_date(finite_or_null(raw), w))


def winsorize_by_date(df: DataFrame, value: str = "flow", out: str = "flow_w",
                      probs=WINSOR_PROBS, accuracy: int = 10000,
                      population: DataFrame | None = None) -> DataFrame:
    """Clamp ``value`` to its date's ``probs`` quantiles (type 7) across funds.

    ``population`` (default ``df``) supplies the values the quantiles are taken
    over. The bounds are one row per calendar date, so they are broadcast and the
    rows stay partitioned by fund. Null stays null.
    """
    bounds = exact_quantiles(population if population is not None else df, [DATE], value,
                             list(probs), accuracy).select(DATE, F.col("q0").alias("_lo"),
                                                           F.col("q1").alias("_hi"))
    x = F.col(value)
    clamped = F.when(x.isNotNull(), F.least(F.greatest(x, F.col("_lo")), F.col("_hi")))
    return df.join(F.broadcast(bounds), DATE, "left").withColumn(out, clamped).drop("_lo", "_hi")


def annual_flows(flows: DataFrame, value: str = "flow_w", min_months: int = MIN_MONTHS) -> DataFrame:
    """Per fund and calendar year: ``n``, ``flow_ann = 12 mean``, ``flowvol_ann = sqrt(12) sd``."""
    n = F.count(value)
    return (flows.groupBy(FUND, F.year(DATE).cast("int").alias("year"))
            .agg(n.alias("n"),
                 F.when(n >= min_months, 12.0 * F.avg(value)).alias("flow_ann"),
                 F.when(n >= min_months, F.sqrt(F.lit(12.0)) * F.stddev_samp(value))
                 .alias("flowvol_ann")))
