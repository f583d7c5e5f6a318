"""Rolling six-factor regressions and the alpha measures built on them.

For every fund-month the fund's excess return is regressed on the six
factors over the 36 preceding rows (never the current one). The regression
needs only the 36 sums of cross products of ``(1, factors, excess return)``
over the window, which one per-fund sliding window frame computes exactly
(no differences of running sums, so no cancellation). The 7x7 normal
equations of a whole Arrow batch are then solved at once on the executors.

Rows are put in order while they are still narrow, before the factors and the
products are attached: sorting the wide rows would take many times the memory.
Solving comes last, because Spark no longer knows the rows to be partitioned by
fund afterwards and would shuffle them again for another window or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.linalg import moment_columns, solve_moments
from fundlens.functions.parsing import finite_or_null
from fundlens.operators.flows import DATE, FUND, guard_unique_date
from fundlens.sources.raw import FACTOR_COLUMNS

WINDOW = 36
MIN_OBS = 30
MIN_MONTHS = 10


def attach_factors(monthly: DataFrame, factors: DataFrame) -> DataFrame:
    """Left join of the month's factors on the exact date, plus ``rexcess = mret - rf``
    and ``_row``, the row's place in the fund's history from 1.

    The factor table has one row per month of the calendar, so broadcasting
    it is bounded by the calendar, not by the data.
    """
    numbered = monthly.withColumn("_row", F.row_number().over(Window.partitionBy(FUND).orderBy(DATE)))
    out = numbered.join(F.broadcast(factors), DATE, "left")
    return out.withColumn("rexcess", F.col("mret") - F.col("rf"))


def rolling_factor_ols(df: DataFrame, y: str = "rexcess", xs: list[str] = FACTOR_COLUMNS,
                       window: int = WINDOW, min_obs: int = MIN_OBS) -> DataFrame:
    """Add ``n_used, alpha_hat, alpha_t, <x>_b, <x>_t, r2`` per fund-month.

    Row ``i`` of a fund (by date, from 1) uses rows ``i - window .. i - 1``.
    Complete rows have ``y`` and every ``x``; ``n_used`` counts them.
    Estimates are null for ``i <= window``, ``n_used < min_obs`` or a singular
    design. t values are null where the fit leaves no residual, as for a fund that
    never moves. A fund with two rows on one date fails the job.
    """
    return solve_rolling(rolling_moments(df, y, xs, window, min_obs), xs)


def rolling_moments(df: DataFrame, y: str = "rexcess", xs: list[str] = FACTOR_COLUMNS,
                    window: int = WINDOW, min_obs: int = MIN_OBS) -> DataFrame:
    """Add ``n_used`` and ``_m0, _m1, ...``, the sums that :func:`solve_rolling` fits from.

    Joins and windows by fund that follow keep the rows' partitioning.
    """
    w = Window.partitionBy(FUND).orderBy(DATE)
    preceding = w.rowsBetween(-window, -1)
    if "_row" not in df.columns:
        df = df.withColumn("_row", F.row_number().over(w))
    complete = F.col(y).isNotNull()
    for x in xs:
        complete = complete & F.col(x).isNotNull()
    one = F.when(complete, F.lit(1.0)).otherwise(F.lit(0.0))
    terms = [one] + [F.when(complete, F.col(c)).otherwise(F.lit(0.0)) for c in xs + [y]]
    products = moment_columns(terms)

    base = df.withColumns({f"_w{i}": F.coalesce(F.sum(p).over(preceding), F.lit(0.0))
                           for i, p in enumerate(products)})
    n_used = F.col("_w0")
    usable = (F.col("_row") > window) & (n_used >= min_obs)
    moments = {f"_m{i}": F.when(usable, F.col(f"_w{i}")) for i in range(len(products))}
    moments["_m0"] = guard_unique_date(moments["_m0"], w)
    moments["n_used"] = guard_unique_date(n_used.cast("int"), w)
    return base.withColumns(moments).drop("_row", *[f"_w{i}" for i in range(len(products))])


def solve_rolling(df: DataFrame, xs: list[str] = FACTOR_COLUMNS) -> DataFrame:
    """Replace the sums of :func:`rolling_moments` by the estimates."""
    m = len(xs) + 2
    sums = [f"_m{i}" for i in range(m * (m + 1) // 2)]
    solved = df.withColumn("_fit", solve_moments([F.col(c) for c in sums], m))

    def fit(name):
        return finite_or_null(F.col(f"_fit.{name}"))

    out = {"alpha_hat": fit("c0"), "alpha_t": F.try_divide(fit("c0"), fit("s0"))}
    for j, x in enumerate(xs, start=1):
        out[f"{x}_b"] = fit(f"c{j}")
    for j, x in enumerate(xs, start=1):
        out[f"{x}_t"] = F.try_divide(fit(f"c{j}"), fit(f"s{j}"))
    out["r2"] = fit("r2")
    return solved.withColumns(out).drop("_fit", *sums)


def with_realized_alpha(betas: DataFrame, xs: list[str] = FACTOR_COLUMNS) -> DataFrame:
    """``alpha_realized = rexcess - sum beta_k * factor_k`` (intercept kept in)."""
    fitted = None
    for x in xs:
        term = F.col(f"{x}_b") * F.col(x)
        fitted = term if fitted is None else fitted + term
    return betas.withColumn("alpha_realized", F.col("rexcess") - fitted)


def annualize(df: DataFrame, value: str, out: str, min_months: int = MIN_MONTHS) -> DataFrame:
    """Per fund and calendar year: ``n`` non-null values and ``12 * mean`` gated on ``min_months``."""
    n = F.count(value)
    return (df.groupBy(FUND, F.year(DATE).cast("int").alias("year"))
            .agg(n.alias("n"), F.when(n >= min_months, 12.0 * F.avg(value)).alias(out)))


SNAPSHOT_COLUMNS = ["alpha_t"] + [f"{x}_t" for x in FACTOR_COLUMNS] + ["r2"]


def december_snapshot(betas: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Year-end t-statistics and fit per fund-year, from the December row.

    A fund has at most one row per date, so at most one December row per
    year; with none the values are null.
    """
    december = F.month(DATE) == 12
    return (betas.groupBy(FUND, F.year(DATE).cast("int").alias("year"))
            .agg(*[F.max(F.when(december, F.col(c))).alias(c) for c in columns]))


def reports_by_fund(reports: DataFrame) -> DataFrame:
    """One row per fund with its reports as a sorted array of
    ``(year, report_dt, monthly_exp)``, ``monthly_exp = exp_ratio / 12``.

    Keyed by fund alone so it joins the fund-partitioned monthly rows without
    re-shuffling them.
    """
    rep = F.struct(F.year("caldt").cast("int").alias("year"), F.col("caldt").alias("report_dt"),
                   (F.col("exp_ratio") / 12.0).alias("monthly_exp"))
    return reports.groupBy(FUND).agg(F.array_sort(F.collect_list(rep)).alias("_reports"))


def with_value_added(df: DataFrame, w=None) -> DataFrame:
    """Add ``_va`` (array, one entry per report of the month's year) plus the
    month's ``va_sum`` and ``va_n``.

    Each report of the fund in the month's calendar year pairs with the month.
    Output rows are ordered by ``(caldt, report_dt)``; the first pair of a month
    multiplies by the previous month's assets, later pairs by the month's own
    assets, because the previous output row is then the same month.
    ``value_added = (alpha_realized + monthly_exp) * prev_mtna``.
    Expects ``_reports`` from :func:`reports_by_fund` (null when none) and
    uses ``_prev_mtna`` when the caller already computed it in its window.
    """
    year = F.year(DATE).cast("int")
    reps = F.filter(F.coalesce(F.col("_reports"), F.array()), lambda r: r["year"] == year)
    if "_prev_mtna" not in df.columns:
        w = w or Window.partitionBy(FUND).orderBy(DATE)
        df = df.withColumn("_prev_mtna", F.lag("mtna").over(w))
    va = F.transform(reps, lambda r, i: F.struct(
        r["report_dt"].alias("report_dt"), r["monthly_exp"].alias("monthly_exp"),
        ((F.col("alpha_realized") + r["monthly_exp"])
         * F.when(i == 0, F.col("_prev_mtna")).otherwise(F.col("mtna"))).alias("value_added")))
    df = df.withColumn("_va", va)
    vals = F.transform("_va", lambda s: s["value_added"])
    return df.withColumns({
        "va_sum": F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))),
        "va_n": F.size(F.filter(vals, lambda x: x.isNotNull())),
    })


def explode_value_added(df: DataFrame) -> DataFrame:
    """One row per (month, report) pair; a month without a report keeps one null row."""
    return (df.select(FUND, DATE, F.explode_outer("_va").alias("_p"))
            .select(FUND, DATE, F.col("_p.report_dt").alias("report_dt"),
                    F.col("_p.monthly_exp").alias("monthly_exp"),
                    F.col("_p.value_added").alias("value_added")))
