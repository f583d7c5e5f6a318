"""Yearly rebalanced, fee-aware equity curves without a position loop.

Every January a portfolio buys its investable funds in equal weights after a
buy fee. A fund whose monthly row goes missing is sold (sell fee) and the
proceeds sit in cash for the rest of the year; a present row with a null
return holds its value; survivors pay the sell fee in December. The month
by month simulation reduces to one pass over the year's dates per position:

    alive(i,t) = fund i has a row on every grid date up to t
    value(i,t) = (1 - buy) * prod_{s<=t, alive(i,s)} (1 + coalesce(r(i,s), 0))
                 * (1 - sell  if not alive(i,t) or December)
    G(t)       = mean_i value(i,t)

and equity compounds the last ``G`` of earlier years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.flows import guard_unique_date

BUY_FEE = 0.01
SELL_FEE = 0.01
CURVE = ["model", "portfolio"]
YEAR_KEYS = ["model", "portfolio", "evaluation_year"]


def position_growth(universe: DataFrame, monthly: DataFrame, buy_fee: float = BUY_FEE,
                    sell_fee: float = SELL_FEE) -> DataFrame:
    """Value of each position on each grid date of its portfolio-year.

    ``universe`` holds (model, portfolio, evaluation_year, fundno) of the
    January-investable funds; ``monthly`` distinct cleaned monthly rows, one per
    fund and date (a repeated date fails the job).
    """
    w_check = Window.partitionBy("crsp_fundno").orderBy("caldt")
    returns = F.struct("caldt", guard_unique_date(F.col("mret"), w_check).alias("mret"))
    # A fund's year is one row from here on, however many portfolios hold the fund.
    years = (monthly.select("crsp_fundno", F.year("caldt").cast("int").alias("evaluation_year"),
                            returns.alias("_month"))
             .groupBy("crsp_fundno", "evaluation_year")
             .agg(F.map_from_entries(F.collect_list("_month")).alias("_returns"))
             .withColumnRenamed("crsp_fundno", "fundno"))
    held = universe.select(*YEAR_KEYS, "fundno").join(years, ["fundno", "evaluation_year"], "left")
    # The grid has at most one date per month for each portfolio-year, so its
    # size is bounded by models x portfolios x months, not by the fund count.
    grid = (held.select(*YEAR_KEYS, F.explode(F.map_keys("_returns")).alias("_date")).distinct()
            .groupBy(*YEAR_KEYS).agg(F.array_sort(F.collect_list("_date")).alias("_grid")))
    returns_of = F.coalesce("_returns", F.create_map().cast("map<date,double>"))
    rows = held.join(F.broadcast(grid), YEAR_KEYS).withColumn("_returns", returns_of)

    def month(path, date):
        last = F.element_at(path, -1)
        alive = last["alive"] & F.map_contains_key("_returns", date)
        grown = last["growth"] * (1.0 + F.coalesce(F.col("_returns")[date], F.lit(0.0)))
        return F.concat(path, F.array(F.struct(date.alias("caldt"), alive.alias("alive"),
                                               F.when(alive, grown).otherwise(last["growth"]).alias("growth"))))

    start = F.array(F.struct(F.lit(None).cast("date").alias("caldt"), F.lit(True).alias("alive"),
                             F.lit(1.0).alias("growth")))
    path = F.aggregate("_grid", start, month)
    rows = rows.select(*YEAR_KEYS, "fundno", F.explode(F.slice(path, F.lit(2), F.size("_grid"))).alias("_p")).select(
        *YEAR_KEYS, "fundno", "_p.*")
    exit_fee = F.when(~F.col("alive") | (F.month("caldt") == 12), F.lit(1.0 - sell_fee)) \
        .otherwise(F.lit(1.0))
    value = F.lit(1.0 - buy_fee) * F.col("growth") * exit_fee
    return rows.select(*YEAR_KEYS, "fundno", "caldt", "alive", value.alias("value"))


def portfolio_equity(positions: DataFrame, initial_equity: float = 1.0,
                     start_year: int | None = 2020, end_year: int | None = 2025) -> DataFrame:
    """Monthly equity and return per (model, portfolio) from position values.

    ``G`` is the mean position value per grid date. Equity is the initial
    equity times the last ``G`` of every earlier included year times ``G``; the
    return is ``G / G(previous grid date) - 1`` with ``G = 1`` before the year's
    first date. ``None`` bounds mean the data's own range.
    """
    if start_year is not None:
        positions = positions.where(F.col("evaluation_year") >= start_year)
    if end_year is not None:
        positions = positions.where(F.col("evaluation_year") <= end_year)
    g = positions.groupBy(*YEAR_KEYS, "caldt").agg(F.avg("value").alias("_g"))
    in_year = Window.partitionBy(*YEAR_KEYS).orderBy("caldt")
    g = g.withColumn("portfolio_return",
                     F.col("_g") / F.coalesce(F.lag("_g").over(in_year), F.lit(1.0)) - 1.0)
    year_end = g.groupBy(*YEAR_KEYS).agg(F.max_by("_g", "caldt").alias("_g_last"))
    earlier = Window.partitionBy(*CURVE).orderBy("evaluation_year").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = year_end.withColumn("_carry", F.coalesce(F.product("_g_last").over(earlier),
                                                     F.lit(1.0))).drop("_g_last")
    return g.join(carry, YEAR_KEYS).select(
        *CURVE, "caldt", "evaluation_year",
        (F.lit(initial_equity) * F.col("_carry") * F.col("_g")).alias("portfolio_equity"),
        "portfolio_return")


def month_end_price(prices: DataFrame) -> DataFrame:
    """The latest row of each calendar month per symbol, with its real trading date."""
    last = F.max_by(F.struct("date", "price"), "date")
    return (prices.where(F.col("date").isNotNull())
            .groupBy("symbol", F.trunc("date", "month").alias("month"))
            .agg(last.alias("_last"))
            .select("symbol", "month", F.col("_last.date").alias("date"),
                    F.col("_last.price").alias("price")))


def buy_hold_equity(prices: DataFrame, base_date: str = "2020-01-02",
                    first_month: str = "2020-01-01", last_month: str = "2025-12-01") -> DataFrame:
    """Month-end price over the price on exactly ``base_date``, no fees, plus
    ``qqq_return`` month on month (first null)."""
    ends = month_end_price(prices).where(
        F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    base = (prices.where(F.col("date") == F.lit(base_date).cast("date"))
            .groupBy("symbol").agg(F.max("price").alias("_base")))
    w = Window.partitionBy("symbol").orderBy("date")
    eq = ends.join(base, "symbol", "left").withColumn("equity", F.try_divide("price", "_base"))
    return eq.select("symbol", "date", "equity",
                     (F.try_divide(F.col("equity"), F.lag("equity").over(w)) - 1.0).alias("qqq_return"))


def period_return(curves: DataFrame, keys: list[str], equity: str = "equity") -> DataFrame:
    """``equity / previous row's equity - 1`` per series; first row, null equity
    or a zero previous equity give null."""
    w = Window.partitionBy(*keys).orderBy("caldt")
    prev = F.lag(equity).over(w)
    return curves.withColumn("period_return", F.try_divide(F.col(equity), prev) - 1.0)


def max_drawdown(curves: DataFrame, keys: list[str], equity: str = "equity") -> DataFrame:
    """Minimum of ``(equity - running peak) / running peak`` per series."""
    w = Window.partitionBy(*keys).orderBy("caldt").rowsBetween(Window.unboundedPreceding, 0)
    dd = F.try_divide(F.col(equity) - F.max(equity).over(w), F.max(equity).over(w))
    return curves.withColumn("_dd", dd).groupBy(*keys).agg(F.min("_dd").alias("max_drawdown"))


def cumulative_return(returns: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``prod(1 + r) - 1`` over non-null returns per series."""
    r = F.col(value)
    return returns.groupBy(*keys).agg(
        (F.product(F.when(r.isNotNull(), 1.0 + r).otherwise(F.lit(1.0))) - 1.0)
        .alias("cumulative_return"))


def sharpe_ratio(returns: DataFrame, keys: list[str], value: str = "rexcess") -> DataFrame:
    """``sqrt(12) * mean / sd`` of monthly excess returns; null under two values or zero sd."""
    n = F.count(value)
    sd = F.stddev_samp(value)
    return returns.groupBy(*keys).agg(
        n.alias("n"),
        F.when((n >= 2) & (sd != 0), F.sqrt(F.lit(12.0)) * F.avg(value) / sd).alias("sharpe"))


def active_return(curves: DataFrame, bench: DataFrame) -> DataFrame:
    """How far each portfolio beats the benchmark, from months in which both have a return.

    Dates within a month can differ, so returns are paired by calendar month. A portfolio
    without a common month has ``n_months`` 0 and nulls.
    """
    months = bench.where(F.col("qqq_return").isNotNull()).select(
        F.trunc("date", "month").alias("_month"), "qqq_return")
    # One benchmark row per month of the calendar.
    paired = curves.withColumn("_month", F.trunc("caldt", "month")).join(F.broadcast(months), "_month", "left")
    active = F.col("portfolio_return") - F.col("qqq_return")
    out = paired.groupBy(*CURVE).agg(
        F.count(active).alias("n_months"), (12 * F.avg(active)).alias("active_return"),
        (F.sqrt(F.lit(12.0)) * F.stddev_samp(active)).alias("tracking_error"),
        F.avg((active > 0).cast("double")).alias("months_ahead"))
    return out.select(*CURVE, "n_months", "active_return", "tracking_error",
                      F.try_divide("active_return", "tracking_error").alias("information_ratio"), "months_ahead")


def yearly_trades(universe: DataFrame, positions: DataFrame) -> DataFrame:
    """What each portfolio buys and sells in January to get from drifted to equal weights.

    ``universe`` holds the funds of each portfolio-year with their number ``n_funds``,
    ``positions`` their values as in :func:`position_growth`. Funds sold into cash during
    the year before have no weight left, but their cash counts in the portfolio's value.
    """
    last = positions.groupBy(*YEAR_KEYS, "fundno").agg(
        F.max_by(F.struct("value", "alive"), "caldt").alias("_last"))
    totals = last.groupBy(*YEAR_KEYS).agg(F.sum("_last.value").alias("_total"))
    # Both broadcast tables have one row per model, portfolio and year.
    before = last.where("_last.alive").join(F.broadcast(totals), YEAR_KEYS).select(
        "model", "portfolio", (F.col("evaluation_year") + 1).alias("evaluation_year"), "fundno",
        F.try_divide("_last.value", "_total").alias("weight_before")).where("weight_before > 0")
    held = universe.select(*YEAR_KEYS).distinct()
    before = before.join(F.broadcast(held), YEAR_KEYS, "left_semi")
    after = universe.select(*YEAR_KEYS, "fundno", (1 / F.col("n_funds")).alias("weight_after"))
    both = after.join(before, [*YEAR_KEYS, "fundno"], "full").fillna(0.0, ["weight_before", "weight_after"])
    action = F.when(F.col("weight_before") == 0, "buy").when(F.col("weight_after") == 0, "sell").otherwise("keep")
    return both.select(*YEAR_KEYS, "fundno", "weight_before", "weight_after",
                       (F.col("weight_after") - F.col("weight_before")).alias("trade"), action.alias("action"))
