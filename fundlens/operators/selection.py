"""Ranking forecasts and selecting the funds each portfolio holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.ranking import ranked_within

# Portfolio labels and the share of ranked funds each holds; None holds all.
PORTFOLIOS = [("Top 5%", 0.05), ("Top 10%", 0.10), ("Top 25%", 0.25), ("Top 50%", 0.50),
              ("All Funds", None)]
GROUP = ["model", "evaluation_year"]


def ranked_predictions(forecasts: DataFrame) -> DataFrame:
    """Rank 1, 2, ... within (model, year) by forecast descending, nulls last, ties by fund id.

    ``n`` is the group's row count.
    """
    rows = forecasts.select("model", "evaluation_year", "fundno", "predicted_alpha")
    return ranked_within(rows, GROUP, "predicted_alpha", "fundno").withColumn(
        "rank", F.col("rank").cast("int"))


def top_fraction(ranked: DataFrame, portfolios=PORTFOLIOS) -> DataFrame:
    """One row per (model, portfolio, year, selected fund).

    All portfolios come from one ranking: each ranked row is exploded into the
    portfolios whose cut-off ``ceil(f * n)`` (in double precision) it meets.
    """
    entries = []
    for label, frac in portfolios:
        keep = F.lit(True) if frac is None else F.col("rank") <= F.ceil(F.lit(frac) * F.col("n"))
        entries.append(F.when(keep, F.lit(label)))
    chosen = ranked.select("*", F.explode(F.array(*entries)).alias("portfolio"))
    return chosen.where(F.col("portfolio").isNotNull()).select(
        "model", "portfolio", "evaluation_year", "fundno", F.col("rank").cast("int").alias("rank"))


def january_universe(selected: DataFrame, monthly: DataFrame) -> DataFrame:
    """Selected funds with a monthly row in January of the evaluation year, plus
    ``n_funds`` per (model, portfolio, year); years with none are absent."""
    january = (monthly.where(F.month("caldt") == 1)
               .select(F.col("crsp_fundno").alias("fundno"),
                       F.year("caldt").cast("int").alias("evaluation_year"))
               .distinct())
    kept = selected.join(january, ["fundno", "evaluation_year"], "left_semi")
    keys = ["model", "portfolio", "evaluation_year"]
    counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_funds"))
    return kept.join(counts, keys).select(*keys, "fundno", "n_funds")


def holdings_returns(selected: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly returns in the evaluation year of every selected fund (left join)."""
    months = monthly.select(F.col("crsp_fundno").alias("fundno"),
                            F.year("caldt").cast("int").alias("evaluation_year"), "caldt", "mret")
    return selected.join(months, ["fundno", "evaluation_year"], "left").select(
        "model", "portfolio", "evaluation_year", "fundno", "caldt", "mret")
