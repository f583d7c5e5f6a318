"""Studies of the fund market itself: persistence of alpha, luck against skill, and what
looking ahead does to a panel's returns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import panel as panel_ops
from fundlens.operators.flows import DATE, FUND
from fundlens.operators.quantiles import exact_quantiles
from fundlens.operators.ranking import ranked_within
from fundlens.operators.resampling import (LEAST_MONTHS, alpha_t_values, drawn_months,
                                           simulated_percentiles)
from fundlens.operators.rolling import attach_factors
from fundlens.plans.features import annual_alpha, annual_table, load_inputs, model_panel_from
from fundlens.session import materialize
from fundlens.sources.raw import FACTOR_COLUMNS

DECILES = 10
PERCENTILES = [1, 5, 10, 50, 90, 95, 99]
FIRST_YEAR = 2004


def decile_moves(alphas: DataFrame) -> DataFrame:
    """How funds move between deciles of ``alpha_ann`` from one calendar year to the next.

    ``alphas`` has one row per fund and year. Decile 1 holds the highest values, ties go
    to lower fund ids. Funds without a value in the following year have a null
    ``next_decile``; the latest year only serves as a following one.
    """
    ranked = ranked_within(alphas.where("alpha_ann is not null").select(FUND, "year", "alpha_ann"),
                           ["year"], "alpha_ann", FUND)
    placed = materialize(ranked.select(
        FUND, "year", "alpha_ann", (1 + F.floor(DECILES * (F.col("rank") - 1) / F.col("n"))).cast("int").alias("decile")))
    following = placed.select(FUND, (F.col("year") - 1).alias("year"), F.col("decile").alias("next_decile"),
                              F.col("alpha_ann").alias("next_alpha"))
    latest = placed.agg(F.max("year").alias("latest"))
    moves = (placed.join(F.broadcast(latest), F.col("year") < F.col("latest"))
             .join(following, [FUND, "year"], "left")
             .groupBy("decile", "next_decile")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("next_alpha").alias("mean_next_alpha")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("decile"))
    return moves.select("decile", "next_decile", "n", share.alias("share"), "mean_next_alpha")


def alpha_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do winners stay winners: moves between deciles of realised alpha, all years pooled."""
    return decile_moves(materialize(annual_alpha(spark, source_dir)))


def skill_table(rows: DataFrame, runs: int = 1000, seed: int = 1) -> DataFrame:
    """Percentiles of the funds' alpha t-values beside those of histories without alpha.

    ``rows`` are monthly rows with ``rexcess`` and the factors; incomplete ones are left
    out, then funds with fewer than 36. Per percentile: ``n_funds`` and ``actual_t``
    across funds, ``simulated_t``, its mean over the runs, and ``share_below``, the share
    of runs in which it lies below ``actual_t``. Without funds the result is empty.
    """
    complete = rows.select(FUND, DATE, "rexcess", *FACTOR_COLUMNS).dropna()
    # One row per month of the calendar.
    months = complete.groupBy(DATE).agg(*[F.first(c).alias(c) for c in FACTOR_COLUMNS]).orderBy(DATE).collect()
    factors = np.array([[r[c] for c in FACTOR_COLUMNS] for r in months]).reshape(-1, len(FACTOR_COLUMNS))
    numbers = rows.sparkSession.createDataFrame(
        [(r[DATE], i) for i, r in enumerate(months)], f"{DATE} date, month int")
    # The fits cost far more than their rows weigh, so the number of tasks is given here:
    # adaptive execution would merge small partitions.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    histories = (complete.join(F.broadcast(numbers), DATE).repartition(tasks, FUND).groupBy(FUND)
                 .agg(F.collect_list(F.struct("month", "rexcess")).alias("rows"))
                 .where(F.size("rows") >= LEAST_MONTHS))
    counts = drawn_months(len(months), runs, seed) if months else np.zeros((runs, 0), int)
    fits = materialize(alpha_t_values(histories, factors, counts))

    actual = exact_quantiles(fits.select(F.lit(0).alias("all"), "alpha_t"), ["all"], "alpha_t",
                             [p / 100 for p in PERCENTILES])
    actual = actual.select("n", F.posexplode(F.array(*[f"q{i}" for i in range(len(PERCENTILES))])).alias("i", "t"))
    simulated = simulated_percentiles(fits, PERCENTILES).select(F.posexplode("simulated").alias("i", "s"))
    names = F.array(*[F.lit(p) for p in PERCENTILES])
    return (actual.join(simulated, "i", "left").groupBy("i", "n", "t")
            .agg(F.avg("s").alias("simulated_t"), F.avg((F.col("s") < F.col("t")).cast("double")).alias("share_below"))
            .select(names[F.col("i")].alias("percentile"), F.col("n").alias("n_funds"),
                    F.col("t").alias("actual_t"), "simulated_t", "share_below"))


def luck_or_skill(spark: SparkSession, source_dir: str, runs: int = 1000, seed: int = 1) -> DataFrame:
    """Tell skill from luck: the funds' alphas against resampled histories without any."""
    inputs = load_inputs(spark, source_dir)
    return skill_table(attach_factors(inputs.monthly, inputs.factors), runs, seed)


def kept_against_investable(monthly: DataFrame, annual: DataFrame, panel: DataFrame) -> DataFrame:
    """Mean yearly returns of funds investable each January and of those a panel keeps.

    Investable are funds with a row of ``annual`` in the year before and a monthly row in
    January; kept are those of them with a row of ``panel`` in the year itself. A month
    without a return counts as 0.
    """
    year = F.year(DATE).cast("int").alias("year")
    returns = monthly.groupBy(FUND, year).agg(
        (F.product(1 + F.coalesce(F.col("mret"), F.lit(0.0))) - 1).alias("ret"),
        F.max(F.month(DATE) == 1).alias("january"))
    reported = annual.select(FUND, (F.year(DATE) + 1).alias("year")).distinct()
    kept = panel.select(FUND, year).distinct().withColumn("kept", F.lit(True))
    funds = (returns.where(F.col("january") & (F.col("year") >= FIRST_YEAR))
             .join(reported, [FUND, "year"], "left_semi").join(kept, [FUND, "year"], "left"))
    table = funds.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_investable"), F.count("kept").alias("n_kept"),
        F.avg("ret").alias("return_investable"), F.avg(F.when(F.col("kept"), F.col("ret"))).alias("return_kept"))
    return table.withColumn("gap", F.col("return_kept") - F.col("return_investable"))


def survivorship_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the model panel's look-ahead flatters the returns of the funds it offers."""
    inputs = load_inputs(spark, source_dir)
    annual = materialize(annual_table(inputs))
    return kept_against_investable(inputs.monthly, annual, panel_ops.lag_predictors(annual))


def sorted_alphas(panel: DataFrame, predictors: list[str] = panel_ops.FEATURES) -> DataFrame:
    """Alpha of the tenth of funds highest and lowest in each single predictor.

    Funds are sorted within each year, ties by fund id, rows without the predictor left
    out; the yearly mean alphas of both ends are then averaged over the years.
    ``spread_t`` is the t-value of their yearly difference, null if it never varies. A
    predictor without values has no years. Only the order of a predictor matters.
    """
    values = F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("value"))
                                 for p in predictors]))
    rows = panel.select(FUND, F.year(DATE).alias("year"), panel_ops.TARGET, values.alias("_p")).select(
        FUND, "year", panel_ops.TARGET, "_p.*").where("value is not null")
    ranked = ranked_within(rows, ["predictor", "year"], "value", FUND)
    end = F.ceil(F.lit(1 / DECILES) * F.col("n"))
    alpha = F.col(panel_ops.TARGET)
    yearly = ranked.groupBy("predictor", "year").agg(
        F.avg(F.when(F.col("rank") <= end, alpha)).alias("top"),
        F.avg(F.when(F.col("rank") > F.col("n") - end, alpha)).alias("bottom"))
    means = yearly.groupBy("predictor").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("top").alias("top_alpha"), F.avg("bottom").alias("bottom_alpha"),
        F.stddev_samp(F.col("top") - F.col("bottom")).alias("deviation"))
    spread = F.col("top_alpha") - F.col("bottom_alpha")
    names = panel.sparkSession.createDataFrame([(p,) for p in predictors], "predictor string")
    return names.join(means, "predictor", "left").select(
        "predictor", F.coalesce("n_years", F.lit(0)).alias("n_years"), "top_alpha", "bottom_alpha",
        spread.alias("spread"), F.try_divide(spread * F.sqrt("n_years"), F.col("deviation")).alias("spread_t"))


def predictor_sorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The simple rule that models must beat: sorting funds by one predictor at a time."""
    return sorted_alphas(materialize(model_panel_from(load_inputs(spark, source_dir))))
