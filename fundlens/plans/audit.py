"""Checks of the input tables before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.parsing import clean_number, parse_day_first, parse_iso, parse_month_first
from fundlens.operators.panel import numeric_predictors
from fundlens.plans.features import load_inputs, model_panel_from
from fundlens.sources import sinks
from fundlens.sources.raw import RAW_SCHEMAS, as_delivered, missing_columns, read_raw

# How the text of a column has to read; other text columns may hold anything.
READERS = {
    ("fund_returns", "caldt"): parse_day_first, ("fund_returns", "mret"): clean_number,
    ("fund_returns", "mtna"): clean_number, ("fund_profile", "caldt"): parse_day_first,
    ("fund_profile", "first_offer_dt"): parse_day_first, ("fund_profile", "mgr_dt"): parse_day_first,
    ("fund_profile", "tna_latest"): clean_number, ("factor_returns", "dateff"): parse_day_first,
    ("index_prices", "Date"): parse_month_first, ("front_loads", "begdt"): parse_iso,
    ("front_loads", "enddt"): parse_iso, ("rear_loads", "begdt"): parse_iso, ("rear_loads", "enddt"): parse_iso,
    ("model_forecasts", "caldt"): parse_iso,
}
MISSING_TEXTS = ["", "na", "n/a"]
# Columns whose values must occur in another table.
REFERENCES = {("fund_profile", "crsp_fundno"): "funds", ("front_loads", "crsp_fundno"): "funds",
              ("rear_loads", "crsp_fundno"): "funds", ("model_forecasts", "fundno"): "funds",
              ("fund_returns", "caldt"): "factor dates"}


def is_missing(column: str, kind: str) -> Column:
    """Null, NaN, or text that stands for a missing value."""
    value = F.col(column)
    if kind == "string":
        return value.isNull() | F.lower(F.trim(value)).isin(MISSING_TEXTS)
    return value.isNull() | F.isnan(value) if kind in ("double", "float") else value.isNull()


def column_faults(table: str, rows: DataFrame) -> DataFrame:
    """One row per column of ``rows``: how many values are missing or unreadable."""
    counts = [F.count(F.lit(1)).alias("n_rows")]
    for i, (name, kind) in enumerate(rows.dtypes):
        missing, reader = is_missing(name, kind), READERS.get((table, name))
        counts.append(F.count_if(missing).alias(f"missing_{i}"))
        bad = ~missing & reader(name).isNull() if reader else F.lit(False)
        counts.append(F.count_if(bad).alias(f"unreadable_{i}"))
    found = F.explode(F.array(*[F.struct(
        F.lit(name).alias("column"), F.col(f"missing_{i}").alias("n_missing"),
        F.col(f"unreadable_{i}").alias("n_unreadable")) for i, name in enumerate(rows.columns)]))
    return rows.agg(*counts).select("n_rows", found.alias("found")).select(
        F.lit(table).alias("table"), "found.column", "n_rows", "found.n_missing", "found.n_unreadable")


def unmatched(table: str, column: str, rows: DataFrame, known: DataFrame) -> DataFrame:
    """How many rows have a value that ``known`` (one column, ``value``) lacks.

    Rows are counted per value before the values are looked up, so a value that very many
    rows share is joined once. Missing values are not counted here.
    """
    reader = READERS.get((table, column))
    values = rows.select((reader(column) if reader else F.col(column)).alias("value")).where(
        "value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return values.join(known.distinct(), "value", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_unmatched")).select(
        F.lit(table).alias("table"), F.lit(column).alias("column"), "n_unmatched")


def require_columns(spark: SparkSession, source_dir: str) -> None:
    """Fail, naming all of them, when tables lack required columns."""
    missing = [name for table in RAW_SCHEMAS
               for name in missing_columns(as_delivered(spark, source_dir, table), table)]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def audit_inputs(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per column of every input table: missing, unreadable and unmatched values.

    Fails before any other work if required columns are absent or the model panel has no
    numeric predictor. Tables may be Parquet or CSV. ``n_unmatched`` counts fund ids
    without monthly rows and monthly dates without factors, and is null elsewhere.
    """
    require_columns(spark, source_dir)
    numeric_predictors(model_panel_from(load_inputs(spark, source_dir)))
    tables = {name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS}
    known = {"funds": tables["fund_returns"].select(F.col("crsp_fundno").alias("value")),
             "factor dates": tables["factor_returns"].select(parse_day_first("dateff").alias("value"))}
    faults = reduce(DataFrame.union, [column_faults(name, rows) for name, rows in tables.items()])
    strays = reduce(DataFrame.union, [unmatched(table, column, tables[table], known[other])
                                      for (table, column), other in REFERENCES.items()])
    report = faults.join(strays, ["table", "column"], "left")
    return sinks.write_table(report, output_dir, "input_audit")
