"""Fund age, manager tenure and the three screens that fix the fund universe.

A report passes when the fund is at least three years old with at least
$5 million in assets, is neither exchange traded nor an index fund, and
holds at least 70 % in common plus preferred stock. A fund that passes in
any report keeps its whole monthly history (the universe semi-join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_AGE_MONTHS = 36
MIN_ASSETS = 5.0
MIN_EQUITY_SHARE = 70.0
# Flag values that mark exchange-traded funds and index funds.
EXCHANGE_TRADED_FLAGS = ["F", "N"]
INDEX_FUND_FLAGS = ["B", "D", "E"]


def months_between_dates(later, earlier) -> Column:
    """Whole months from ``earlier`` to ``later`` with days ignored."""
    later, earlier = F.col(later), F.col(earlier)
    return (12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("int")


def with_age_tenure(reports: DataFrame) -> DataFrame:
    """Add ``age_months`` (int) and ``manager_tenure`` (years, double)."""
    return reports.withColumns({
        "age_months": months_between_dates("caldt", "first_offer_dt"),
        "manager_tenure": months_between_dates("caldt", "mgr_dt").cast("double") / 12.0,
    })


def age_size_pass(min_age: int = MIN_AGE_MONTHS, min_assets: float = MIN_ASSETS) -> Column:
    """Null age or assets fails the screen."""
    return F.coalesce((F.col("age_months") >= min_age) & (F.col("tna_latest") >= min_assets),
                      F.lit(False))


def active_pass() -> Column:
    """Missing flags never drop a report."""
    etf = F.coalesce(F.trim("et_flag").isin(EXCHANGE_TRADED_FLAGS), F.lit(False))
    index = F.coalesce(F.trim("index_fund_flag").isin(INDEX_FUND_FLAGS), F.lit(False))
    return ~etf & ~index


def clamped_share(c: str) -> Column:
    """Percent holding clamped to [0, 100], null as 0."""
    x = F.col(c)
    return F.when(x.isNull(), F.lit(0.0)).otherwise(F.least(F.greatest(x, F.lit(0.0)), F.lit(100.0)))


def equity_share() -> Column:
    return clamped_share("per_com") + clamped_share("per_pref")


def equity_pass(min_share: float = MIN_EQUITY_SHARE) -> Column:
    return equity_share() >= min_share


def screen_age_size(reports: DataFrame) -> DataFrame:
    return with_age_tenure(reports).where(age_size_pass())


def screen_active(reports: DataFrame) -> DataFrame:
    return reports.where(active_pass())


def screen_equity(reports: DataFrame) -> DataFrame:
    return reports.withColumns({
        "per_com": clamped_share("per_com"),
        "per_pref": clamped_share("per_pref"),
    }).withColumn("equity_share", F.col("per_com") + F.col("per_pref")).where(
        F.col("equity_share") >= MIN_EQUITY_SHARE)


def screened_reports(reports: DataFrame) -> DataFrame:
    """Reports passing all three screens, with age and tenure attached."""
    return with_age_tenure(reports).where(age_size_pass() & active_pass() & equity_pass())


def fund_universe(monthly: DataFrame, reports: DataFrame) -> DataFrame:
    """Monthly rows of every fund that passed the screens in at least one report.

    A left-semi join: the screened side is reduced to distinct fund ids, so
    the join never multiplies monthly rows.
    """
    funds = screened_reports(reports).select("crsp_fundno").distinct()
    return monthly.join(funds, "crsp_fundno", "left_semi")
