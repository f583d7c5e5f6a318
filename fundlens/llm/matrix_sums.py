"""Matrices that tasks compute from their rows, added up by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def add_up(pieces: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """(place, line) rows with the lines of each place added up."""
    total: dict[int, np.ndarray] = {}
    for places, lines in pieces:
        for place, line in zip(places.tolist(), lines, strict=True):
            if place in total:
                total[place] += line
            else:
                total[place] = line.copy()
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array([*total], pa.int64()), pa.array([*total.values()], pa.list_(pa.float64()))],
            ["place", "line"])


def matrix_sum(rows: DataFrame, matrix: Callable[[pa.RecordBatch], np.ndarray], height: int,
               width: int) -> np.ndarray:
    """The sum of ``matrix(batch)``, each of ``height`` lines, over all batches of ``rows``.

    Every task adds up its own batches first; then the lines of one place meet. Only
    the sum reaches the driver.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add_up((np.arange(height), matrix(batch)) for batch in batches if batch.num_rows)

    def of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add_up((batch.column("place").to_numpy(), np.asarray(batch.column("line").flatten()).reshape(
            -1, width)) for batch in batches if batch.num_rows)

    schema = "place long, line array<double>"
    out = np.zeros((height, width))
    for row in rows.mapInArrow(of_batches, schema).repartition("place").mapInArrow(
            of_lines, schema).collect():
        out[row["place"]] = row["line"]
    return out
