"""Fee schedules: the highest load per schedule and the load in force on a date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEDULE = ["crsp_fundno", "begdt", "enddt"]
CONTINGENT_DEFERRED = "C"


def schedule_max(loads: DataFrame, value: str) -> DataFrame:
    """Highest non-null load per (fund, begdt, enddt); a null enddt is its own schedule.

    Collapsing tiers first shrinks the table before any date lookup.
    """
    return loads.groupBy(*SCHEDULE).agg(F.max(value).alias(value))


def rear_schedules(rear: DataFrame) -> DataFrame:
    return rear.where(F.trim("load_type") == CONTINGENT_DEFERRED)


def load_in_force(keys: DataFrame, schedules: DataFrame, value: str,
                  date_col: str = "caldt") -> DataFrame:
    """Highest load whose ``begdt <= date <= enddt`` for each (fund, date) key; 0 when none.

    An interval join: equality on the fund with the range as the join's
    residual condition, so only a fund's own schedules are compared. A null
    ``enddt`` never matches. Every key is kept.
    """
    sched = schedules.select(F.col("crsp_fundno").alias("_f"), "begdt", "enddt", value)
    cond = ((F.col("crsp_fundno") == F.col("_f")) & (F.col("begdt") <= F.col(date_col))
            & (F.col(date_col) <= F.col("enddt")))
    joined = keys.join(sched, cond, "left")
    return (joined.groupBy("crsp_fundno", date_col)
            .agg(F.coalesce(F.max(value), F.lit(0.0)).alias(value)))
