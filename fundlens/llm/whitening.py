"""Whitening of embeddings: uncorrelated components of equal variance.

Equal vectors are grouped first. Their number is the weight that they enter the
covariance with, and each distinct vector is whitened once, then joined back to its
rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.matrix_sums import matrix_sum
from fundlens.llm.storage import stored

COMPONENTS = 8
# Vectors are compared and summed as whole numbers, this many steps to one.
STEPS, SHIFT = 1024, 100_000
# Rows of one vector that are joined back in the same task.
ROWS_A_PART = 50_000
# Eigenvalues below this share of the largest are rounding noise.
NOISE = 1e-12


class Moments(NamedTuple):
    n: int
    sums: list
    covariance: np.ndarray


def matrix_of(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch, one a line."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def weighted_moments(vectors: DataFrame, column: str) -> Moments:
    """Sums and covariance of a column of vectors, each counted ``weight`` times.

    Whole numbers are summed exactly. Vectors are centred before they are multiplied.
    """
    n = vectors.agg(F.sum("weight")).first()[0] or 0
    if not n:
        return Moments(0, [], np.zeros((0, 0)))
    entries = vectors.select("weight", F.posexplode(column).alias("place", "entry"))
    places = entries.groupBy("place").agg(F.sum(F.col("weight") * F.col("entry")).alias("total"),
                                          F.sum("weight").alias("n")).orderBy("place").collect()
    if any(row["n"] != n for row in places):
        raise ValueError("the vectors differ in length")
    sums = [row["total"] for row in places]
    means = np.array(sums, float) / n

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix_of(batch.column(column)) - means
        return centred.T @ (centred * batch.column("weight").to_numpy()[:, None])

    total = matrix_sum(vectors.select("weight", column), products, len(means), len(means))
    return Moments(n, sums, total / n)


def distinct_vectors(vectors: DataFrame, copies_count: bool) -> DataFrame:
    """(key, again, x, weight, parts) of each distinct vector among (vec_id, key, again, x, part)."""
    return vectors.groupBy("key", "again").agg(
        F.first("x").alias("x"), (F.count("*") if copies_count else F.lit(1).cast("long")).alias("weight"),
        F.collect_set("part").alias("parts"))


def whole_vectors(table: DataFrame, column: str, parts: int = 1) -> DataFrame:
    """(vec_id, key, again, x, part) of all usable vectors.

    Left out are missing and empty vectors and those with missing or infinite entries. ``key`` and
    ``again`` identify the vector x, ``part`` spreads the rows of one vector.
    """
    usable = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("entries", lambda c: F.floor(c * STEPS) + SHIFT)
    return table.select("vec_id", F.col(column).cast("array<double>").alias("entries")).filter(
        F.coalesce(usable & (F.size("entries") > 0), F.lit(False))).select("vec_id", steps.alias("x")).select(
        "vec_id", F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("again"), "x",
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))


def principal_axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit directions, one a line, of the first components."""
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:most], directions.T[::-1][:most]
    # Either sign is right; the largest entry is made positive so that runs agree.
    largest = np.abs(directions).argmax(axis=1)
    return values, directions * np.sign(directions[np.arange(len(values)), largest])[:, None]


def whitened_vectors(table: DataFrame, column: str = "embedding", most: int = COMPONENTS,
                     copies_count: bool = True) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error), one row per usable vector.

    ``whitened`` holds the first ``most`` components, ``explained`` their shares of the
    variance, ``n`` the vectors fitted on, ``identity_error`` how far the covariance of
    all whitened vectors is from the identity. ``deviation`` is n^2 times the squared
    distance from the mean, null if that leaves 64 bits. Components in which the vectors
    do not vary are null. Without ``copies_count`` equal vectors are fitted on as one.
    Vectors of different lengths are an error. Repeated rows stay.
    """
    parts = 1 + table.count() // ROWS_A_PART
    rows = whole_vectors(table, column, parts)
    distinct = stored(distinct_vectors(rows, copies_count), "distinct-vectors")
    n, sums, covariance = weighted_moments(distinct, "x")
    variances, axes = principal_axes(covariance, most) if n else (np.zeros(0), np.zeros((0, 0)))
    varies = variances > NOISE * max(variances.max(initial=0.0), 1e-300)
    scaled = axes[varies] / np.sqrt(variances[varies])[:, None]
    exact, means = np.array(sums, np.int64), np.array(sums, float) / max(n, 1)

    def whiten(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch.column("x"))
            apart = n * x - exact
            # Whole numbers wrap around; the float sum tells when they did.
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            yield pa.RecordBatch.from_arrays([
                *[batch.column(name) for name in ("key", "again", "parts", "weight")],
                pa.array((apart * apart).sum(axis=1), mask=~fits),
                pa.array([*((x - means) @ scaled.T)], pa.list_(pa.float64()))],
                ["key", "again", "parts", "weight", "deviation", "found"])

    white = stored(distinct.mapInArrow(
        whiten, "key long, again long, parts array<long>, weight long, deviation long, found array<double>"),
        "whitened")
    error = np.abs(weighted_moments(white, "found").covariance - np.eye(len(scaled))).max(
        initial=0.0) if len(scaled) else 0.0
    place = iter(range(len(scaled)))
    whitened = [F.col("found")[next(place)] if v else F.lit(None).cast("double") for v in varies]
    shares = (variances / max(np.trace(covariance), 1e-300)).tolist()
    return rows.select("vec_id", "key", "again", "part").join(
        white.withColumn("part", F.explode("parts")), ["key", "again", "part"]).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation",
        F.array(*whitened).cast("array<double>").alias("whitened"),
        F.array(*[F.lit(x) for x in shares]).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def whitening_table(table: DataFrame) -> DataFrame:
    """One row per usable vector and component, components numbered from 1."""
    white = whitened_vectors(table)
    return white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value.whitened").alias("whitened"),
        F.col("value.explained").alias("explained"), "identity_error")
