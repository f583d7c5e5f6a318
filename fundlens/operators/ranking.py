"""Exact ranks in groups of any size.

A window over a whole group puts all of its rows into one task. Here every group is cut
into slices by value first; a row's rank is its place in its slice plus the number of
rows in earlier slices. Where many rows share one value, their slice is cut again by the
column that breaks ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64


def slice_bounds(rows: DataFrame, groups: list[str], value: str, tie: str, slices: int) -> DataFrame:
    """Per group: ``n`` and the values and ties that cut it into slices of about equal size.

    The bounds are approximate, so they are fetched once, one row per group, and
    every later step sees the same ones.
    """
    shares = [i / slices for i in range(1, slices)] or [0.5]
    bounds = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, shares).alias("_values"),
        F.percentile_approx(tie, shares).alias("_ties"))
    return rows.sparkSession.createDataFrame(bounds.collect(), bounds.schema)


def ranked_within(rows: DataFrame, groups: list[str], value: str, tie: str,
                  slices: int = SLICES) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, ... by ``value`` descending, nulls last, ties by ``tie``
    ascending, and ``n``, the number of rows of the group."""
    bounds = slice_bounds(rows, groups, value, tie, slices).withColumnsRenamed(
        {g: f"_g{i}" for i, g in enumerate(groups)})
    v = F.col(value)
    above = F.coalesce(F.size(F.filter("_values", lambda c: c > v)), F.lit(0))
    on_bound = F.coalesce(F.array_contains("_values", v), F.lit(False))
    place = F.when(v.isNull(), F.lit(2 * slices)).otherwise(2 * above + on_bound.cast("int"))
    within = F.when(v.isNull() | on_bound, F.size(F.filter("_ties", lambda c: c < F.col(tie)))).otherwise(0)
    placed = rows.join(F.broadcast(bounds), [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)])
    placed = placed.select(*rows.columns, "n", place.alias("_slice"), within.alias("_part"))

    slice_keys = [*groups, "_slice", "_part"]
    earlier = Window.partitionBy(*groups).orderBy("_slice", "_part").rowsBetween(
        Window.unboundedPreceding, -1)
    before = placed.groupBy(*slice_keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(slice_keys)],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy(*slice_keys).orderBy(v.desc_nulls_last(), F.col(tie).asc())
    joined = placed.join(before, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(slice_keys)])
    return joined.select(*rows.columns, (F.col("_before") + F.row_number().over(order)).alias("rank"), "n")
