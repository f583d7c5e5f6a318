"""Cleaning of the raw tables: parse text, drop exact copies, quarantine.

Each ``clean_*`` function takes the raw DataFrame (as read by
``fundlens.sources.raw.read_raw``) and returns a :class:`Cleaned` pair: the
rows downstream jobs use and the rows set aside because their key date does
not parse, kept with their raw text so they can be inspected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.parsing import (clean_number, finite_or_null, parse_day_first,
                                        parse_iso, parse_month_first)
from fundlens.sources.raw import FACTOR_COLUMNS

BENCHMARK_SYMBOL = "QQQ"
# Monthly rows that one task sorts, each in about 150 bytes of memory.
ROWS_A_TASK = 1_000_000


@dataclass
class Cleaned:
    rows: DataFrame
    quarantine: DataFrame


def _split(parsed: DataFrame, key: str, raw_cols: list[str], out_cols: list[str]) -> Cleaned:
    good = parsed.where(F.col(key).isNotNull()).select(*out_cols)
    bad = parsed.where(F.col(key).isNull()).select(*raw_cols)
    return Cleaned(good, bad)


def clean_fund_returns(raw: DataFrame) -> Cleaned:
    """Distinct raw monthly rows with day-first dates and numeric returns/assets."""
    parsed = raw.dropDuplicates().select(
        "*",
        parse_day_first("caldt").alias("_caldt"),
        clean_number("mret").alias("_mret"),
        clean_number("mtna").alias("_mtna"),
    )
    out = [F.col("crsp_fundno"), F.col("crsp_portno"), F.col("_caldt").alias("caldt"),
           F.col("_mret").alias("mret"), F.col("_mtna").alias("mtna")]
    return _split(parsed, "_caldt", raw.columns, out)


def dealt_by_fund(rows: DataFrame, n_rows: int, rows_a_task: int) -> DataFrame:
    """``rows`` hash-partitioned by fund, so that a task's share does not grow with the table.

    Small tables get the session's number of partitions, which Spark may merge. Larger ones
    get at least one for every ``rows_a_task`` rows, and those are not merged: a task that
    sorts more rows than its memory holds writes them to disk.
    """
    needed = 1 + n_rows // rows_a_task
    if needed == 1:
        return rows.repartition("crsp_fundno")
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(needed, usual), "crsp_fundno")


def monthly_rows(raw: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """Distinct cleaned monthly rows ``crsp_fundno, caldt, mret, mtna``.

    Rows are made distinct after parsing, so two spellings of one date count
    once. The family id is carried because it is part of the raw row. The
    result is hash-partitioned by fund and sorted by fund and date.
    """
    parsed = raw.select(
        "crsp_fundno", "crsp_portno",
        parse_day_first("caldt").alias("caldt"),
        clean_number("mret").alias("mret"),
        clean_number("mtna").alias("mtna")).where(F.col("caldt").isNotNull())
    # In this order copies are neighbours. Every later per-fund window needs the same
    # partitioning and order, so the monthly rows are shuffled and sorted only once, and no
    # hash table of a whole partition takes memory beside the sort.
    row = F.struct("caldt", "crsp_portno", "mret", "mtna")
    before = F.lag(row).over(Window.partitionBy("crsp_fundno").orderBy("caldt", "crsp_portno", "mret", "mtna"))
    marked = dealt_by_fund(parsed, raw.count(), rows_a_task).withColumn("_copy", row.eqNullSafe(before))
    return marked.where(~F.col("_copy")).drop("_copy")


def clean_fund_profile(raw: DataFrame) -> Cleaned:
    """Distinct raw attribute reports with parsed dates and reported assets."""
    parsed = raw.dropDuplicates().select(
        "*",
        parse_day_first("caldt").alias("_caldt"),
        parse_day_first("first_offer_dt").alias("_first_offer_dt"),
        parse_day_first("mgr_dt").alias("_mgr_dt"),
        clean_number("tna_latest").alias("_tna_latest"),
    )
    out = [F.col("crsp_fundno"), F.col("crsp_portno"), F.col("_caldt").alias("caldt"),
           F.col("_first_offer_dt").alias("first_offer_dt"), F.col("_mgr_dt").alias("mgr_dt"),
           F.col("_tna_latest").alias("tna_latest"), "per_com", "per_pref", "turn_ratio",
           "exp_ratio", "et_flag", "index_fund_flag"]
    return _split(parsed, "_caldt", raw.columns, out)


def profile_rows(raw: DataFrame) -> DataFrame:
    """Distinct cleaned attribute reports (rows with an unparseable date dropped)."""
    return clean_fund_profile(raw).rows.dropDuplicates()


def clean_factor_returns(raw: DataFrame) -> DataFrame:
    """Factor returns keyed by their parsed day-first date ``caldt``."""
    return raw.select(parse_day_first("dateff").alias("caldt"),
                      *FACTOR_COLUMNS[:5], "rf", "umd")


def validate_factor_returns(factors: DataFrame) -> None:
    """Fail when a factor date does not parse, repeats, or a return is null.

    The factor file is small (one row per month), so the check is a single
    cheap aggregate run before anything is written.
    """
    value_cols = FACTOR_COLUMNS + ["rf"]
    any_null = F.lit(False)
    for c in value_cols:
        any_null = any_null | F.col(c).isNull()
    stats = factors.agg(
        F.count_if(F.col("caldt").isNull()).alias("bad_dates"),
        (F.count("caldt") - F.countDistinct("caldt")).alias("repeats"),
        F.count_if(any_null).alias("null_returns"),
    ).first()
    if stats.bad_dates or stats.repeats or stats.null_returns:
        raise ValueError(
            f"factor file is not complete: {stats.bad_dates} unparseable dates, "
            f"{stats.repeats} repeated dates, {stats.null_returns} rows with null returns")


def clean_index_prices(raw: DataFrame) -> DataFrame:
    """Benchmark prices: month-first dates, exact copies once, symbol column."""
    return (raw.dropDuplicates()
            .select(F.lit(BENCHMARK_SYMBOL).alias("symbol"),
                    parse_month_first("Date").alias("date"),
                    F.col("Price").alias("price")))


def clean_front_loads(raw: DataFrame) -> Cleaned:
    parsed = raw.dropDuplicates().select(
        "*", parse_iso("begdt").alias("_begdt"), parse_iso("enddt").alias("_enddt"))
    out = ["crsp_fundno", F.col("_begdt").alias("begdt"), F.col("_enddt").alias("enddt"),
           "dollar_amt", "front_load"]
    return _split(parsed, "_begdt", raw.columns, out)


def clean_rear_loads(raw: DataFrame) -> Cleaned:
    parsed = raw.dropDuplicates().select(
        "*", parse_iso("begdt").alias("_begdt"), parse_iso("enddt").alias("_enddt"))
    out = ["crsp_fundno", F.col("_begdt").alias("begdt"), F.col("_enddt").alias("enddt"),
           F.trim("load_type").alias("load_type"), "time_period", "rear_load"]
    return _split(parsed, "_begdt", raw.columns, out)


def clean_model_forecasts(raw: DataFrame) -> DataFrame:
    """Long forecast table: normalised model name, ISO date, finite values."""
    caldt = parse_iso("caldt")
    return raw.select(
        F.lower(F.trim("model")).alias("model"),
        caldt.alias("caldt"),
        F.year(caldt).cast("int").alias("evaluation_year"),
        F.col("fundno"),
        finite_or_null("actual_alpha").alias("actual_alpha"),
        finite_or_null("predicted_alpha").alias("predicted_alpha"),
    )


def repeated_forecast_keys(forecasts: DataFrame) -> DataFrame:
    """(model, caldt, fundno) keys that occur more than once, with their counts."""
    return (forecasts.groupBy("model", "caldt", "fundno").count()
            .where(F.col("count") > 1))


def validate_unique_forecasts(forecasts: DataFrame) -> None:
    """Fail, naming all of them, when forecast keys repeat."""
    keys = [f"({r.model}, {r.caldt}, {r.fundno})x{r['count']}"
            for r in repeated_forecast_keys(forecasts).toLocalIterator()]
    if keys:
        raise ValueError(f"forecast keys repeat: {', '.join(keys)}")
