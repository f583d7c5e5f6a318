"""What keeps jobs in proportion to their input: how often and how wide rows are shuffled and sorted."""

import datetime as dt

from pyspark.sql import functions as F

from fundlens.operators import portfolio, rolling
from fundlens.operators.panel import FEATURES, TARGET
from fundlens.plans import features, fees
from fundlens.sources.clean import monthly_rows
from fundlens.sources.raw import FACTOR_COLUMNS
from tests.conftest import table_dir

FACTORS = ", ".join(f"{x} double" for x in FACTOR_COLUMNS)


def plan_of(df) -> list[str]:
    """The physical plan's lines, from the result down to the inputs."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_monthly_rows_are_sorted_before_factors_and_products_are_attached(spark):
    monthly = spark.createDataFrame([], "crsp_fundno long, caldt date, mret double, mtna double")
    factors = spark.createDataFrame([], f"caldt date, {FACTORS}, rf double")
    plan = plan_of(rolling.rolling_factor_ols(rolling.attach_factors(monthly, factors)))
    sorts = [i for i, line in enumerate(plan) if "Sort [crsp_fundno" in line]
    joined = next(i for i, line in enumerate(plan) if "BroadcastHashJoin" in line)
    assert len(sorts) == 1 and sorts[0] > joined


def test_copies_of_monthly_rows_are_dropped_by_the_sort_that_windows_need(spark):
    rows = [(1, 7, "31/01/2020", "0.1", None), (1, 7, "31/01/2020", "0.1", None), (1, 7, "29/02/2020", "0.1", None),
            (1, 8, "31/01/2020", "0.1", None), (2, 7, "31/01/2020", "0.1", "5"), (2, 7, "31/01/2020", "0.10", "5.0"),
            (2, 7, "31/01/2020", None, "5"), (2, 7, "no date", "0.1", "5")]
    monthly = monthly_rows(spark.createDataFrame(
        rows, "crsp_fundno long, crsp_portno long, caldt string, mret string, mtna string"))
    january, february = dt.date(2020, 1, 31), dt.date(2020, 2, 29)
    assert sorted(map(tuple, monthly.collect()), key=str) == sorted([
        (1, 7, january, 0.1, None), (1, 7, february, 0.1, None), (1, 8, january, 0.1, None),
        (2, 7, january, 0.1, 5.0), (2, 7, january, None, 5.0)], key=str)
    factors = spark.createDataFrame([], f"caldt date, {FACTORS}, rf double")
    plan = plan_of(rolling.rolling_factor_ols(rolling.attach_factors(monthly, factors)))
    assert sum("Sort [crsp_fundno" in line for line in plan) == 1
    assert not any("HashAggregate" in line for line in plan)


def test_larger_monthly_tables_are_sorted_in_more_tasks(spark):
    raw = spark.range(120).select(
        (F.col("id") % 40).alias("crsp_fundno"), F.lit(7).cast("long").alias("crsp_portno"),
        F.concat(F.lit("28/0"), (F.col("id") / 40 + 1).cast("int"), F.lit("/2020")).alias("caldt"),
        F.lit("0.1").alias("mret"), F.lit("5").alias("mtna"))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monthly = monthly_rows(raw, rows_a_task=5)
    assert monthly.rdd.getNumPartitions() == 25 > usual
    funds_of = monthly.groupBy(F.spark_partition_id().alias("task")).agg(F.collect_set("crsp_fundno").alias("funds"))
    assert sorted(fund for row in funds_of.collect() for fund in row.funds) == list(range(40))
    assert monthly_rows(raw, rows_a_task=100).rdd.getNumPartitions() == usual
    assert sorted(monthly.collect()) == sorted(monthly_rows(raw).collect()) and monthly.count() == 120


def test_solved_fits_are_not_shuffled_for_value_added(spark):
    rows = spark.createDataFrame([], f"crsp_fundno long, caldt date, mret double, mtna double, {FACTORS}, "
                                     "rexcess double")
    reports = spark.createDataFrame([], "crsp_fundno long, caldt date, exp_ratio double")
    plan = plan_of(features.value_added_table(rows, reports))
    solved = next(i for i, line in enumerate(plan) if "ArrowEvalPython" in line)
    assert not any("Exchange" in line or "Sort" in line for line in plan[:solved])


def test_positions_are_not_shuffled_month_by_month(spark):
    months = [(fund, dt.date(2020, m, 28), 0.1) for fund in (1, 2) for m in (1, 2, 12) if (fund, m) != (2, 2)]
    monthly = spark.createDataFrame(months, "crsp_fundno long, caldt date, mret double")
    universe = spark.createDataFrame([("ols", "All Funds", 2020, fund) for fund in (1, 2, 3)],
                                     "model string, portfolio string, evaluation_year int, fundno long")
    positions = portfolio.position_growth(universe, monthly)
    plan = plan_of(positions)
    months_made = next(i for i, line in enumerate(plan) if "Generate" in line)
    assert not any("Exchange" in line or "Sort" in line for line in plan[:months_made])
    got = {(r.fundno, r.caldt.month): (r.alive, round(r.value, 6)) for r in positions.collect()}
    assert got == {(1, 1): (True, 1.089), (1, 2): (True, 1.1979), (1, 12): (True, 1.304513),
                   (2, 1): (True, 1.089), (2, 2): (False, 1.07811), (2, 12): (False, 1.07811),
                   (3, 1): (False, 0.9801), (3, 2): (False, 0.9801), (3, 12): (False, 0.9801)}


def test_fees_compute_the_panel_once(spark):
    plan = plan_of(fees.fee_schedule_by_year(spark, table_dir("sf0.001")))
    assert not any("ArrowEvalPython" in line for line in plan)


def test_standardizing_computes_the_panel_once(spark):
    plan = plan_of(features.standardize_panel(spark, table_dir("sf0.001")))
    assert not any("ArrowEvalPython" in line for line in plan)
