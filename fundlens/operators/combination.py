"""One forecast from many models, each trusted by its accuracy so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.ranking import ranked_within

SELECTED_SHARE = 0.10


def model_weights(forecasts: DataFrame) -> DataFrame:
    """(model, evaluation_year, weight): one over the mean squared error of all earlier years.

    All models weigh the same in a year in which one of them has no earlier error, or
    none but zeros. The result has one row per model and year.
    """
    error = F.pow(F.col("actual_alpha") - F.col("predicted_alpha"), 2)
    yearly = forecasts.groupBy("model", "evaluation_year").agg(
        F.sum(error).alias("error"), F.count(error).alias("n"))
    earlier = Window.partitionBy("model").orderBy("evaluation_year").rowsBetween(Window.unboundedPreceding, -1)
    past = yearly.select("model", "evaluation_year", F.try_divide(
        F.sum("n").over(earlier), F.sum("error").over(earlier)).alias("trust"))
    year = Window.partitionBy("evaluation_year")
    known = F.count("trust").over(year) == F.count(F.lit(1)).over(year)
    return past.select("model", "evaluation_year", F.when(known, F.col("trust")).otherwise(1.0).alias("weight"))


def combined_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per year and fund with a forecast: the weighted mean of its models' forecasts.

    ``forecasts`` has one row per model, year and fund; missing forecasts are left out.
    ``disagreement`` is the sample standard deviation across models, null for a single
    one. Funds are ranked within the year, ties by fund id, and the top tenth is selected.
    A forecast never depends on the realised alpha of its own or a later year.
    """
    given = forecasts.where("predicted_alpha is not null")
    weights = model_weights(given)
    votes = given.join(F.broadcast(weights), ["model", "evaluation_year"]).groupBy(
        "evaluation_year", F.col("fundno").alias("crsp_fundno")).agg(
        F.sort_array(F.collect_list(F.struct("model", "weight", "predicted_alpha"))).alias("votes"),
        F.stddev_samp("predicted_alpha").alias("disagreement"))

    # Summed in the order of the models, so that funds with equal forecasts tie exactly.
    def total(value):
        return F.aggregate("votes", F.lit(0.0), lambda done, vote: done + value(vote))

    mean = total(lambda v: v["weight"] * v["predicted_alpha"]) / total(lambda v: v["weight"])
    rows = votes.select("evaluation_year", "crsp_fundno", F.size("votes").cast("long").alias("n_models"),
                        mean.alias("predicted_alpha"), "disagreement")
    ranked = ranked_within(rows, ["evaluation_year"], "predicted_alpha", "crsp_fundno")
    return ranked.select(*rows.columns, F.col("rank").cast("int").alias("rank"),
                         (F.col("rank") <= F.ceil(F.lit(SELECTED_SHARE) * F.col("n"))).alias("selected"))
