"""Descriptive and data-quality jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.parsing import (lenient_number, parse_day_first, parse_iso,
                                        parse_month_first, strict_number)
from fundlens.plans.features import load_reports
from fundlens.sources.raw import read_raw

CORR_VARIABLES = ["tna_latest", "per_com", "per_pref", "turn_ratio", "exp_ratio"]


def funds_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct funds with monthly rows per calendar year."""
    raw = read_raw(spark, source_dir, "fund_returns")
    dated = raw.select("crsp_fundno", F.year(parse_day_first("caldt")).cast("int").alias("year"))
    return (dated.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.count_distinct("crsp_fundno").alias("n_funds")))


def correlation(a: str, b: str) -> Column:
    """Pearson correlation over rows that have both; null where either is constant there."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def correlation_pairs(df: DataFrame, variables: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair, in one aggregate."""
    aggs = []
    for i, a in enumerate(variables):
        for b in variables[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs += [F.count_if(both).alias(f"n|{a}|{b}"), correlation(a, b).alias(f"c|{a}|{b}")]
    wide = df.agg(*aggs)
    entries = []
    for i, a in enumerate(variables):
        for b in variables[i:]:
            n, c = F.col(f"`n|{a}|{b}`"), F.col(f"`c|{a}|{b}`")
            c = F.when(~F.isnan(c), c)
            if a == b:
                c = F.when(c.isNotNull(), F.lit(1.0))
            entries.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                                    n.alias("n_pairs"), c.alias("corr")))
            if a != b:
                entries.append(F.struct(F.lit(b).alias("var1"), F.lit(a).alias("var2"),
                                        n.alias("n_pairs"), c.alias("corr")))
    return wide.select(F.inline(F.array(*entries)))


def corr_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric fund attributes."""
    return correlation_pairs(load_reports(spark, source_dir), CORR_VARIABLES)


def corr_lower_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict lower triangle of the attribute correlations, rounded to two places."""
    pos = F.array(*[F.lit(v) for v in CORR_VARIABLES])
    pairs = corr_matrix(spark, source_dir).select(
        F.col("var1").alias("row_var"), F.col("var2").alias("col_var"),
        F.array_position(pos, F.col("var1")).cast("int").alias("row_pos"),
        F.array_position(pos, F.col("var2")).cast("int").alias("col_pos"),
        F.bround("corr", 2).alias("corr"))
    return pairs.where(F.col("row_pos") > F.col("col_pos"))


# Date columns of the raw tables and the layout each one uses.
DATE_COLUMNS = [
    ("fund_returns", "caldt", "day"), ("fund_profile", "caldt", "day"),
    ("fund_profile", "first_offer_dt", "day"), ("fund_profile", "mgr_dt", "day"),
    ("index_prices", "Date", "month"), ("front_loads", "begdt", "iso"),
    ("front_loads", "enddt", "iso"), ("rear_loads", "begdt", "iso"),
    ("rear_loads", "enddt", "iso"),
]
_PARSERS = {"day": parse_day_first, "month": parse_month_first, "iso": parse_iso}


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct date text of each date column with its parsed date and row count.

    Texts are counted first, so each distinct text is parsed once.
    """
    parts = []
    for table, column, layout in DATE_COLUMNS:
        counted = (read_raw(spark, source_dir, table).groupBy(F.col(column).alias("raw"))
                   .agg(F.count(F.lit(1)).alias("n")))
        parts.append(counted.select(F.lit(table).alias("table"), F.lit(column).alias("column"),
                                    "raw", _PARSERS[layout]("raw").alias("parsed"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient and strict readings of every distinct raw return and asset text."""
    raw = read_raw(spark, source_dir, "fund_returns")
    parts = []
    for column in ["mret", "mtna"]:
        counted = raw.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.select(F.lit(column).alias("column"), "raw",
                                    lenient_number("raw").alias("lenient"),
                                    strict_number("raw").alias("strict"), "n"))
    return parts[0].unionByName(parts[1])


def duplicate_monthly_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund-month keys with more than one raw row, and how many distinct raw rows they hold."""
    raw = read_raw(spark, source_dir, "fund_returns")
    keyed = raw.withColumn("_d", parse_day_first("caldt")).where(F.col("_d").isNotNull())
    per_row = keyed.groupBy("crsp_fundno", "_d", *[c for c in raw.columns if c != "crsp_fundno"]) \
        .agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy("crsp_fundno", F.col("_d").alias("caldt")).agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where(F.col("n_rows") > 1)


def seeded_sample(spark: SparkSession, source_dir: str, n: int = 1500,
                  seed: int = 42) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` attribute reports without replacement.

    Rows are ordered by a seeded hash of their content and the first ``n`` are
    kept; Spark evaluates this as a per-partition top-n and a merge, never a
    full sort. The same seed and input give the same rows on any partitioning.
    """
    raw = read_raw(spark, source_dir, "fund_profile")
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in raw.columns])
    return raw.orderBy(key, *[F.col(c).asc_nulls_first() for c in raw.columns]).limit(n)


def temporal_split(spark: SparkSession, source_dir: str, first_year: int = 2004,
                   test_years: tuple[int, int] = (2020, 2025),
                   train_share: float = 0.7) -> DataFrame:
    """Role of each earlier year for every test year: the first 70 % of years
    train, the rest validate; the test year itself is ``test``."""
    raw = read_raw(spark, source_dir, "fund_profile")
    years = (raw.select(F.year(parse_day_first("caldt")).cast("int").alias("year"))
             .where(F.col("year") >= first_year).distinct())
    tests = F.array(*[F.lit(y) for y in range(test_years[0], test_years[1] + 1)])
    earlier = years.select("year", F.explode(F.filter(tests, lambda t: t > F.col("year")))
                           .alias("test_year"))
    w = Window.partitionBy("test_year").orderBy("year")
    k = F.count(F.lit(1)).over(Window.partitionBy("test_year"))
    roles = earlier.select(
        "test_year", "year",
        F.when(F.row_number().over(w) <= F.floor(F.lit(train_share) * k), "train")
        .otherwise("validate").alias("role"))
    test_rows = spark.range(test_years[0], test_years[1] + 1).select(
        F.col("id").cast("int").alias("test_year"), F.col("id").cast("int").alias("year"),
        F.lit("test").alias("role"))
    out = roles.unionByName(test_rows)
    return out.withColumn("refit", F.col("role") != "test")
