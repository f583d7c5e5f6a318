"""Walk-forward forecasting of next-year fund alpha.

For each evaluation year the panel's earlier years train a model that
predicts that year's realised alpha from the lagged, per-year standardised
predictors. Linear families (OLS, elastic net, plug-in lasso) fit from
yearly sufficient statistics aggregated once by Spark, so every fold,
validation split and penalty value is a sum of small matrices; tree
families use Spark MLlib. Predictions of each year are written separately,
so a stopped run resumes at the first year without committed output.
"""

from __future__ import annotations

import hashlib
import itertools
import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import moments as mom
from fundlens.operators.panel import FEATURES, TARGET, numeric_predictors, standardize_panel
from fundlens.operators.ranking import ranked_within
from fundlens.plans.features import load_inputs, model_panel_from
from fundlens.session import fresh_run_id, materialize
from fundlens.sources import sinks

log = logging.getLogger(__name__)
EVALUATION_YEARS = list(range(2020, 2026))
TRAIN_SHARE = 0.7
PREDICTION_COLUMNS = ["evaluation_year", "crsp_fundno", "predicted_alpha"]


def standardized_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model panel z-scored per year, with ``year``.

    The panel itself is materialised once: folds, moments and predictions
    then read the written table instead of re-running the feature job.
    """
    panel = materialize(model_panel_from(load_inputs(spark, source_dir)))
    return standardize_panel(panel).withColumn("year", F.year("caldt").cast("int"))


def split_years(years: list[int], test_year: int, share: float = TRAIN_SHARE):
    """Earlier years in order: the first ``floor(share * K)`` train, the rest validate."""
    earlier = sorted(y for y in years if y < test_year)
    cut = int(math.floor(share * len(earlier)))
    return earlier[:cut], earlier[cut:]


# ------------------------------------------------------------ linear families

@dataclass
class LinearFit:
    intercept: float
    coef: np.ndarray
    params: dict = field(default_factory=dict)


def linear_predictions(panel: DataFrame, fits: dict[int, LinearFit],
                       features: list[str] = FEATURES) -> DataFrame:
    """Fitted values of each year's rows with that year's coefficients.

    Coefficients are model-sized literals, so prediction is one projection
    over the panel: no join and no shuffle.
    """
    expr = None
    for year, fit in fits.items():
        value = F.lit(float(fit.intercept))
        for name, b in zip(features, fit.coef):
            if np.isfinite(b) and b != 0.0:
                value = value + F.lit(float(b)) * F.col(name)
        expr = F.when(F.col("year") == year, value) if expr is None else expr.when(
            F.col("year") == year, value)
    if expr is None:
        return panel.sparkSession.createDataFrame([], "evaluation_year int, crsp_fundno bigint, "
                                                      "predicted_alpha double")
    rows = panel.where(F.col("year").isin(list(fits)))
    return rows.select(F.col("year").alias("evaluation_year"), "crsp_fundno",
                       expr.alias("predicted_alpha")).distinct()


def ols_fits(blocks: dict[int, mom.Moments], years, p: int) -> dict[int, LinearFit]:
    fits = {}
    for y in years:
        train = mom.total(blocks, [b for b in blocks if b < y], p)
        if y in blocks and train.n > 0:
            b0, coef = mom.ols_aliased(train)
            fits[y] = LinearFit(b0, coef)
    return fits


ENET_MIXING = [round(0.1 * i, 1) for i in range(11)]


def enet_trials(blocks: dict[int, mom.Moments], test_year: int, p: int,
                mixing=ENET_MIXING, n_lambda: int = 100) -> list[dict]:
    """Every (mixing, penalty) trial of one fold with its validation MSE."""
    train_years, valid_years = split_years(list(blocks), test_year)
    train = mom.total(blocks, train_years, p)
    valid = mom.total(blocks, valid_years, p)
    trials = []
    if train.n < 2 or valid.n < 1:
        return trials
    trial_id = 0
    for alpha in mixing:
        for lam, b0, coef in mom.elastic_net_path(train, alpha, n_lambda):
            trials.append({"trial_id": trial_id, "alpha": alpha, "lambda": lam,
                           "mse": valid.mse(b0, coef)})
            trial_id += 1
    return trials


def best_of(trials: list[dict]) -> dict | None:
    """Lowest validation MSE; the first trial wins ties."""
    best = None
    for t in trials:
        if best is None or t["mse"] < best["mse"]:
            best = t
    return best


def enet_fits(blocks: dict[int, mom.Moments], years, p: int) -> dict[int, LinearFit]:
    fits = {}
    for y in years:
        best = best_of(enet_trials(blocks, y, p))
        if best is None or y not in blocks:
            continue
        refit = mom.total(blocks, [b for b in blocks if b < y], p)
        (_, b0, coef), = mom.elastic_net_path(refit, best["alpha"], lambdas=[best["lambda"]])
        fits[y] = LinearFit(b0, coef, {"alpha": best["alpha"], "lambda": best["lambda"],
                                       "mse": best["mse"]})
    return fits


LINEAR_FITTERS = {"ols": ols_fits, "enet": enet_fits}


# ------------------------------------------------------------ fold runner

def input_key(panel: DataFrame, parameters: object = None) -> str:
    """A name for the content of ``panel``, whatever its row order, and the parameters."""
    rows = panel.select(F.xxhash64(*sorted(panel.columns)).alias("h")).agg(
        F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((*rows, parameters)).encode()).hexdigest()[:16]


def prediction_folder(root: str, name: str, key: str, year: int) -> str:
    """Where the predictions of one model, input and evaluation year are written."""
    return f"{root.rstrip('/')}/predictions/model={name}/input={key}/evaluation_year={year}"


def run_folds(spark: SparkSession, name: str, predict_year, years=EVALUATION_YEARS,
              output_dir: str | None = None, key: str = "") -> DataFrame:
    """Predictions of every evaluation year, resumable per year.

    With an output folder, each year's predictions are written to
    ``predictions/model=<name>/input=<key>/evaluation_year=<Y>/run=<id>``;
    ``key`` tells inputs and parameters apart (see ``input_key``). A year that
    already has a committed run is not recomputed. ``predict_year(Y)``
    returns that year's prediction DataFrame.
    """
    root = sinks.resolve_output_dir(spark, output_dir)
    if not root:
        parts = [predict_year(y) for y in years]
        parts = [p for p in parts if p is not None]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
    paths = []
    for y in years:
        folder = prediction_folder(root, name, key, y)
        done = sinks.completed_runs(spark, folder)
        if not done:
            preds = predict_year(y)
            if preds is None:
                continue
            sinks.write_table(preds, folder.rsplit("/", 1)[0], folder.rsplit("/", 1)[1])
            done = sinks.completed_runs(spark, folder)
        paths.append(done[0])
    schema = "evaluation_year int, crsp_fundno bigint, predicted_alpha double"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _linear_job(spark, source_dir, name, fitter, output_dir):
    panel = standardized_panel(spark, source_dir)
    blocks = mom.yearly_moments(panel, FEATURES, TARGET)
    fits = fitter(blocks, EVALUATION_YEARS, len(FEATURES))
    if not sinks.resolve_output_dir(spark, output_dir):
        return linear_predictions(panel, fits)

    def predict_year(y):
        return linear_predictions(panel, {y: fits[y]}) if y in fits else None

    return run_folds(spark, name, predict_year, output_dir=output_dir, key=input_key(panel))


def walk_forward_ols(spark: SparkSession, source_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Yearly expanding-window forecasts by pooled least squares with intercept."""
    return _linear_job(spark, source_dir, "ols", ols_fits, output_dir)


def walk_forward_enet(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Yearly forecasts by elastic net tuned on validation years over mixing and penalty."""
    return _linear_job(spark, source_dir, "enet", enet_fits, output_dir)


def estimator_model(estimator: Estimator):
    """An MLlib regressor as a model function (see :func:`walk_forward`)."""
    def model(train: DataFrame, test: DataFrame) -> DataFrame:
        to_vector = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
        fitted = estimator.fit(to_vector(train), {estimator.getParam("labelCol"): TARGET})
        return fitted.transform(to_vector(test)).select(
            "crsp_fundno", F.col("prediction").alias("predicted_alpha"))

    return model


def walk_forward_model(panel: DataFrame, model) -> DataFrame:
    """Yearly expanding-window forecasts of a model function on the standardised panel.

    The function never sees the target of the year it predicts, or of later years.
    """
    numeric_predictors(panel)
    parts = []
    for year in EVALUATION_YEARS:
        train = panel.where((F.col("year") < year) & F.col(TARGET).isNotNull())
        found = model(train, panel.where(F.col("year") == year).drop(TARGET))
        parts.append(found.select(F.lit(year).alias("evaluation_year"), "crsp_fundno",
                                  F.col("predicted_alpha").cast("double").alias("predicted_alpha")).distinct())
    return reduce(DataFrame.unionByName, parts)


def model_forecasts(spark: SparkSession, source_dir: str, model, panel: DataFrame | None = None):
    """Name and yearly forecasts of a model: a family, an MLlib regressor or a function."""
    if isinstance(model, str):
        if model in LINEAR_FITTERS and panel is not None:
            blocks = mom.yearly_moments(panel, FEATURES, TARGET)
            return model, linear_predictions(panel, LINEAR_FITTERS[model](
                blocks, EVALUATION_YEARS, len(FEATURES)))
        # Importing the tree jobs registers their families.
        from fundlens.plans import trees

        del trees
        return model, FAMILIES[model](spark, source_dir)
    panel = panel if panel is not None else standardized_panel(spark, source_dir)
    if isinstance(model, Estimator):
        return type(model).__name__, walk_forward_model(panel, estimator_model(model))
    return getattr(model, "__name__", type(model).__name__), walk_forward_model(panel, model)


def walk_forward(spark: SparkSession, source_dir: str, family="ols", top: float = 0.10) -> DataFrame:
    """Entry point: every year's predictions of one model plus the top decile.

    ``family`` names a walk-forward job (``ols``, ``enet``, ``lasso``, ``forest``,
    ``boosted``), is an MLlib estimator that reads ``features`` and predicts the target
    column, or any function of two tables: the standardised rows of all earlier years,
    and those of the year to predict without their target. It returns ``crsp_fundno``
    and ``predicted_alpha`` and is called anew for every year. ``in_top_decile`` marks
    the funds ranked within the top ``top`` share of their year (ties by fund id).
    """
    name, preds = model_forecasts(spark, source_dir, family)
    ranked = ranked_within(materialize(preds.select(*PREDICTION_COLUMNS)), ["evaluation_year"],
                           "predicted_alpha", "crsp_fundno")
    return ranked.select(*PREDICTION_COLUMNS, F.lit(name).alias("model"),
                         (F.col("rank") <= F.ceil(F.lit(top) * F.col("n"))).alias("in_top_decile"))


def tune_hyperparameters(spark: SparkSession, source_dir: str,
                         family: str = "enet", grid: str | dict = "balanced",
                         output_dir: str | None = None) -> DataFrame:
    """Every parameter trial of one model family per fold with its validation MSE.

    For the elastic net the whole grid (11 mixing weights x 100 penalties) is
    scored from the yearly moments: one pass over the panel for all folds
    and trials. The tree families (``forest``, ``boosted``) score the trials of ``grid``:
    ``balanced``, ``full`` or a grid of lists; ``params`` describes a trial. With an output
    folder their search resumes where it stopped.
    """
    schema = ("model string, evaluation_year int, trial_id int, alpha double, lambda double, "
              "params string, validation_mse double")
    if family in ("forest", "boosted"):
        from fundlens.plans.trees import tree_trial_table

        rows = [(family, y, t["trial_id"], None, None,
                 ", ".join(f"{k}={v}" for k, v in t["params"].items()), float(t["mse"]))
                for y, trials in tree_trial_table(
                    spark, source_dir, family, grid, output_dir).items() for t in trials]
        return spark.createDataFrame(rows, schema)
    if family != "enet":
        raise ValueError(f"{family} has no parameters to tune")
    panel = standardized_panel(spark, source_dir)
    blocks = mom.yearly_moments(panel, FEATURES, TARGET)
    rows = []
    for y in EVALUATION_YEARS:
        if y not in blocks:
            continue
        for t in enet_trials(blocks, y, len(FEATURES)):
            rows.append(("enet", y, t["trial_id"], float(t["alpha"]), float(t["lambda"]),
                         f"alpha={t['alpha']}, lambda={t['lambda']}", float(t["mse"])))
    return spark.createDataFrame(rows, schema)


def best_trial(spark: SparkSession, source_dir: str, family: str = "enet") -> DataFrame:
    """The lowest-validation-error trial per model family and year; first trial wins ties."""
    trials = tune_hyperparameters(spark, source_dir, family).where(
        F.col("validation_mse").isNotNull() & ~F.isnan("validation_mse"))
    best = F.min_by(F.struct("trial_id", "alpha", "lambda", "params", "validation_mse"),
                    F.struct("validation_mse", "trial_id"))
    return (trials.groupBy("model", "evaluation_year").agg(best.alias("b"))
            .select("model", "evaluation_year", "b.*"))


FAMILIES = {
    "ols": walk_forward_ols,
    "enet": walk_forward_enet,
}


# ------------------------------------------------------------ plug-in lasso

def expanded_panel(panel: DataFrame) -> DataFrame:
    from fundlens.operators.panel import poly_expand

    return poly_expand(panel, FEATURES)


def lasso_terms() -> list[str]:
    from fundlens.operators.panel import expanded_terms

    return expanded_terms(FEATURES)


def lasso_fits(panel: DataFrame, years=EVALUATION_YEARS) -> dict[int, LinearFit]:
    from fundlens.operators.lasso import plug_in_lasso

    terms = lasso_terms()
    wide = materialize(expanded_panel(panel).select("year", TARGET, *terms))
    present = {r.year for r in panel.select("year").distinct().collect()}
    fits = {}
    for y in years:
        if y not in present:
            continue
        b0, coef = plug_in_lasso(wide.where(F.col("year") < y), terms, TARGET)
        if np.isfinite(b0):
            fits[y] = LinearFit(b0, coef)
    return fits


def walk_forward_lasso(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Yearly forecasts by plug-in-penalty lasso on the 170 expanded terms."""
    panel = standardized_panel(spark, source_dir)
    fits = lasso_fits(panel)
    wide = expanded_panel(panel)
    terms = lasso_terms()
    if not sinks.resolve_output_dir(spark, output_dir):
        return linear_predictions(wide, fits, terms)

    def predict_year(y):
        return linear_predictions(wide, {y: fits[y]}, terms) if y in fits else None

    return run_folds(spark, "lasso", predict_year, output_dir=output_dir, key=input_key(panel))


def lasso_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per evaluation year, every expanded term's lasso coefficient; zeros kept, no intercept."""
    panel = standardized_panel(spark, source_dir)
    fits = lasso_fits(panel)
    terms = lasso_terms()
    rows = [(y, t, float(b)) for y, fit in sorted(fits.items()) for t, b in zip(terms, fit.coef)]
    return spark.createDataFrame(rows, "evaluation_year int, variable string, coefficient double")


def _typed_paths(paths: DataFrame) -> DataFrame:
    v = F.col("variable")
    kind = (F.when(v.contains("_x_"), "interaction").when(v.endswith("_sq"), "squared")
            .otherwise("original"))
    return paths.withColumn("term_type", kind)


def selection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per term: type, times selected across years, mean and mean absolute coefficient."""
    paths = _typed_paths(lasso_paths(spark, source_dir))
    return paths.groupBy("variable", "term_type").agg(
        F.count_if(F.col("coefficient") != 0).alias("times_selected"),
        F.avg("coefficient").alias("mean_coefficient"),
        F.avg(F.abs("coefficient")).alias("mean_abs_coefficient"))


def sparsity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: total, selected and zero terms; sparsity and selection rates."""
    paths = lasso_paths(spark, source_dir)
    agg = paths.groupBy("evaluation_year").agg(
        F.count(F.lit(1)).alias("total_terms"),
        F.count_if(F.col("coefficient") != 0).alias("selected_terms"),
        F.count_if(F.col("coefficient") == 0).alias("zero_terms"))
    return agg.withColumns({
        "sparsity_rate": F.col("zero_terms") / F.col("total_terms"),
        "selection_rate": F.col("selected_terms") / F.col("total_terms")})


def sparsity_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and term type: total, selected, selection rate, share of the year's selections."""
    paths = _typed_paths(lasso_paths(spark, source_dir))
    agg = paths.groupBy("evaluation_year", "term_type").agg(
        F.count(F.lit(1)).alias("total_terms"),
        F.count_if(F.col("coefficient") != 0).alias("selected_terms"))
    year_sel = F.sum("selected_terms").over(Window.partitionBy("evaluation_year"))
    return agg.withColumns({
        "selection_rate": F.col("selected_terms") / F.col("total_terms"),
        "share_of_selected": F.try_divide(F.col("selected_terms").cast("double"), year_sel)})


def active_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient paths of terms non-zero in any year, each term's latest year marked."""
    paths = lasso_paths(spark, source_dir)
    w = Window.partitionBy("variable")
    active = paths.withColumn("_any", F.max((F.col("coefficient") != 0).cast("int")).over(w))
    latest = F.col("evaluation_year") == F.max("evaluation_year").over(w)
    return active.where(F.col("_any") == 1).select(
        "variable", "evaluation_year", "coefficient", latest.alias("is_latest_year"))


def top_terms_with_ties(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k most often selected terms, ties kept, with their coefficient paths."""
    paths = lasso_paths(spark, source_dir)
    counts = paths.groupBy("variable").agg(
        F.count_if(F.col("coefficient") != 0).alias("times_selected"))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("times_selected"))))
    top = ranked.where(F.col("rank") <= k)
    return paths.join(top, "variable").select("variable", "times_selected", "rank",
                                              "evaluation_year", "coefficient")


FAMILIES["lasso"] = walk_forward_lasso
