"""Exact per-group quantiles without collecting a whole group.

``percentile`` would hold every value of a group in one task. A month's
cross-section of funds can be very large, so quantiles are found in two
passes that keep every task bounded:

1. a ``percentile_approx`` sketch per group brackets each wanted order
   statistic (the sketch's rank error is at most ``n / accuracy``);
2. only values inside the brackets are counted per distinct value; with the
   exact count of values below each bracket that pins down the order
   statistics, and linear interpolation between them gives the sample
   quantile of type 7 (position ``1 + p (n - 1)``).

Groups of at most ``accuracy`` values skip the bracket and are counted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    accuracy: int = 10000) -> DataFrame:
    """One row per group: ``keys``, ``n`` and ``q0 .. q{len(probs)-1}``.

    Quantiles are over the non-null values of ``value``; a group with no
    value is absent.
    """
    margin = 3.0 / accuracy
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())

    bounds = []
    for p in probs:
        bounds += [max(0.0, p - margin), min(1.0, p + margin)]
    sketch = vals.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", bounds, accuracy).alias("_b"))

    small = F.col("n") <= accuracy
    tagged = vals.join(sketch, keys)
    per_prob = []
    for j in range(len(probs)):
        lo_b, hi_b = F.col("_b")[2 * j], F.col("_b")[2 * j + 1]
        in_band = small | F.col("_v").between(lo_b, hi_b)
        below = F.when(small, F.lit(False)).otherwise(F.col("_v") < lo_b)
        per_prob.append(F.struct(F.lit(j).alias("j"), in_band.alias("in_band"),
                                 below.alias("below")))
    exploded = tagged.select(*keys, "n", "_v", F.explode(F.array(*per_prob)).alias("_p"))
    exploded = exploded.select(*keys, "n", "_v", "_p.j", "_p.in_band", "_p.below")

    below_counts = exploded.groupBy(*keys, "j").agg(F.count_if("below").alias("_below"))
    band = (exploded.where("in_band")
            .groupBy(*keys, "j", "_v").agg(F.count(F.lit(1)).alias("_cnt"), F.first("n").alias("n")))
    order = Window.partitionBy(*keys, "j").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    band = band.withColumn("_cum", F.sum("_cnt").over(order))

    prob_of_j = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("j") + 1)
    pos = F.lit(1.0) + prob_of_j * (F.col("n") - 1)
    ranked = (band.join(below_counts, keys + ["j"])
              .withColumn("_end", F.col("_below") + F.col("_cum"))
              .withColumn("_pos", pos)
              .withColumn("_lo_r", F.floor("_pos"))
              .withColumn("_hi_r", F.least(F.col("_lo_r") + 1, F.col("n"))))
    picked = ranked.groupBy(*keys, "j").agg(
        F.first("n").alias("n"),
        F.first("_pos").alias("_pos"),
        F.first("_lo_r").alias("_lo_r"),
        F.first("_hi_r").alias("_hi_r"),
        F.min(F.when(F.col("_end") >= F.col("_lo_r"), F.col("_v"))).alias("_x_lo"),
        F.min(F.when(F.col("_end") >= F.col("_hi_r"), F.col("_v"))).alias("_x_hi"),
        F.min(F.col("_end") - F.col("_cum")).alias("_first_rank"),
        F.max("_end").alias("_last_rank"))
    frac = F.col("_pos") - F.col("_lo_r")
    guard = (F.col("_first_rank") < F.col("_lo_r")) & (F.col("_last_rank") >= F.col("_hi_r"))
    q = F.when(guard, F.col("_x_lo") + frac * (F.col("_x_hi") - F.col("_x_lo"))).otherwise(
        F.raise_error(F.lit("quantile bracket missed its order statistic")))
    picked = picked.select(*keys, "n", "j", q.alias("q"))
    return picked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("j") == j, F.col("q"))).alias(f"q{j}") for j in range(len(probs))])
