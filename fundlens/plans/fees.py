"""Fee jobs: schedule maxima, loads in force per fund-month, yearly fee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import fees
from fundlens.plans.features import load_inputs, model_panel_from
from fundlens.session import materialize
from fundlens.sources import sinks
from fundlens.sources.clean import clean_front_loads, clean_rear_loads
from fundlens.sources.raw import read_raw


def front_loads_of(spark, source_dir) -> DataFrame:
    return clean_front_loads(read_raw(spark, source_dir, "front_loads")).rows


def rear_loads_of(spark, source_dir) -> DataFrame:
    return clean_rear_loads(read_raw(spark, source_dir, "rear_loads")).rows


def front_load_schedule_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest front load of each fee schedule over its tiers."""
    return fees.schedule_max(front_loads_of(spark, source_dir), "front_load")


def rear_load_schedule_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest contingent deferred rear load of each fee schedule."""
    return fees.schedule_max(fees.rear_schedules(rear_loads_of(spark, source_dir)), "rear_load")


def _fund_months(spark, source_dir) -> DataFrame:
    return load_inputs(spark, source_dir).monthly.select("crsp_fundno", "caldt").distinct()


def front_load_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Front load in force for each fund-month; 0 when no schedule applies."""
    sched = fees.schedule_max(front_loads_of(spark, source_dir), "front_load")
    return fees.load_in_force(_fund_months(spark, source_dir), sched, "front_load")


def rear_load_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contingent deferred rear load in force for each fund-month; 0 when none applies."""
    sched = fees.schedule_max(fees.rear_schedules(rear_loads_of(spark, source_dir)), "rear_load")
    return fees.load_in_force(_fund_months(spark, source_dir), sched, "rear_load")


def fee_schedule_by_year(spark: SparkSession, source_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Whole fee job: mean buy and sell fee over the model panel's rows of each year.

    Every panel row counts once with 0 where no schedule applies; the loads
    are looked up on the distinct panel keys and joined back. The keys are
    materialised, since both lookups and the average read them.
    """
    panel = materialize(model_panel_from(load_inputs(spark, source_dir)).select("crsp_fundno", "caldt"))
    keys = panel.distinct()
    front = fees.load_in_force(keys, fees.schedule_max(front_loads_of(spark, source_dir),
                                                       "front_load"), "front_load")
    rear = fees.load_in_force(keys, fees.schedule_max(
        fees.rear_schedules(rear_loads_of(spark, source_dir)), "rear_load"), "rear_load")
    rows = panel.join(front, ["crsp_fundno", "caldt"], "left").join(
        rear, ["crsp_fundno", "caldt"], "left")
    table = rows.groupBy(F.year("caldt").cast("int").alias("year")).agg(
        F.avg(F.coalesce("front_load", F.lit(0.0))).alias("buy_fee"),
        F.avg(F.coalesce("rear_load", F.lit(0.0))).alias("sell_fee"))
    return sinks.write_table(table, output_dir, "fees_by_year")
