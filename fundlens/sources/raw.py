"""Explicit schemas and readers of the raw tables.

Every raw table arrives as delivered by the data vendor: dates and most
numbers are text. Reading always applies an explicit schema, so a column
that changes type upstream fails loudly instead of being re-inferred.
Tables live under one folder as ``<folder>/<table>.parquet`` (or ``.csv``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FACTOR_COLUMNS = ["mktrf", "smb", "hml", "rmw", "cma", "umd"]

RAW_SCHEMAS = {
    "fund_returns": _schema(("crsp_fundno", _L), ("crsp_portno", _L), ("caldt", _S),
                            ("mret", _S), ("mtna", _S)),
    "fund_profile": _schema(("crsp_fundno", _L), ("crsp_portno", _L), ("caldt", _S),
                            ("first_offer_dt", _S), ("mgr_dt", _S), ("tna_latest", _S),
                            ("per_com", _D), ("per_pref", _D), ("turn_ratio", _D),
                            ("exp_ratio", _D), ("et_flag", _S), ("index_fund_flag", _S)),
    "factor_returns": _schema(("dateff", _S), ("mktrf", _D), ("smb", _D), ("hml", _D),
                              ("rmw", _D), ("cma", _D), ("rf", _D), ("umd", _D)),
    "index_prices": _schema(("Date", _S), ("Price", _D)),
    "front_loads": _schema(("crsp_fundno", _L), ("begdt", _S), ("enddt", _S),
                           ("dollar_amt", _L), ("front_load", _D)),
    "rear_loads": _schema(("crsp_fundno", _L), ("begdt", _S), ("enddt", _S),
                          ("load_type", _S), ("time_period", _I), ("rear_load", _D)),
    "model_forecasts": _schema(("model", _S), ("caldt", _S), ("fundno", _L),
                               ("actual_alpha", _D), ("predicted_alpha", _D)),
}


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def as_delivered(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table with the columns and types of its own file.

    Reads ``<table>.parquet``, or ``<table>.csv`` with a header line where that is missing.
    """
    try:
        return spark.read.parquet(table_path(folder, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.option("header", True).option("escape", '"').csv(table_path(folder, table, "csv"))


def missing_columns(delivered: DataFrame, table: str) -> list[str]:
    """Required columns that a delivered table lacks, whatever their case."""
    present = {c.lower() for c in delivered.columns}
    return [f"{table}.{name}" for name in RAW_SCHEMAS[table].names if name.lower() not in present]


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table, from Parquet or CSV, with its explicit schema.

    A required column that the file lacks is an error. Columns are found by name. Text
    stays as it is until the cleaning step parses it; in columns of numbers, CSV text
    that is no number is null.
    """
    delivered = as_delivered(spark, folder, table)
    if missing := missing_columns(delivered, table):
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
    if all(kind == "string" for _, kind in delivered.dtypes):
        return delivered.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                                  for f in RAW_SCHEMAS[table].fields])
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(folder, table))


def read_forecast_files(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One scan per model family's forecast file, tagged and unioned by name.

    ``paths`` maps a model name to a file holding ``caldt, fundno,
    actual_alpha, predicted_alpha``.
    """
    schema = _schema(("caldt", _S), ("fundno", _L), ("actual_alpha", _D),
                     ("predicted_alpha", _D))
    frames = []
    for model, path in paths.items():
        reader = spark.read.schema(schema)
        frame = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
        frames.append(frame.select(F.lit(model).alias("model"), "*"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
