"""Quality of documents, learned from labels by kernel ridge regression.

Statistics of a text, such as its shares of letters, marks and repeated words, are
mapped to random Fourier features, whose products approximate a Gaussian kernel. Tasks
add up the normal equations of their rows, one set per fold, so that every labelled
document takes part. Isotonic regression turns the scores of documents that a fold did
not learn from into probabilities.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.byte_words import counted_words
from fundlens.llm.matrix_sums import matrix_sum
from fundlens.llm.storage import stored

GOOD = 0.7
FEATURES = 256
FOLDS = 4
PENALTY = 1e-3
SEED = 11
# Raw scores are told apart in steps of a thousandth when they are calibrated.
STEPS = 1000
LOWER, UPPER = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS, SPACE, STOPS = b"0123456789", b" \t\r\v\f", b".,;:!?'\"()-"
OTHER = bytes(b for b in range(128) if b not in LOWER + UPPER + DIGITS + SPACE + STOPS + b"\n")


def statistics(text: bytes) -> list[float]:
    """What a text is made of, as shares and logarithms."""
    size = len(text) or 1
    out = [np.log1p(len(text))]
    out += [(len(text) - len(text.translate(None, kind))) / size
            for kind in (LOWER, UPPER, DIGITS, SPACE, STOPS, OTHER, b"\n")]
    words = counted_words(text)
    number = words.total() or 1
    out += [np.log1p(words.total()), len(words) / number, max(words.values(), default=0) / number]
    letters = marked = 0
    for word, n in words.items():
        letters += n * len(word)
        marked += n * (word[-1] in OTHER or word[-1] in STOPS)
    lines = text.split(b"\n")
    out += [letters / number, marked / number, np.log1p(len(lines)), len(set(lines)) / len(lines),
            len(zlib.compress(text, 1)) / size if text else 0.0]
    return [float(x) for x in out]


def document_statistics(text: str = "text") -> Column:
    """The statistics of a text column; a missing text counts as an empty one."""
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(x.as_py()) for x in texts.cast(pa.large_binary())], pa.list_(pa.float64()))

    return F.arrow_udf(of_texts, "array<double>")(F.coalesce(F.col(text), F.lit("")))


class QualityModel(NamedTuple):
    """Scores statistics; ``raw`` and ``calibrated`` are points of the calibration curve."""

    means: np.ndarray
    scales: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        angles = (statistics - self.means) / self.scales @ self.waves + self.phases
        return np.hstack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones((len(angles), 1))])

    def score(self, column: str = "statistics") -> Column:
        """Probability that a document with such statistics is good."""
        def of_rows(rows: pa.Array) -> pa.Array:
            if not len(rows):
                return pa.array([], pa.float64())
            found = self.features(matrix(rows)) @ self.weights
            return pa.array(np.clip(np.interp(found, self.raw, self.calibrated), 0, 1))

        return F.arrow_udf(of_rows, "double")(F.col(column))


def matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def learn(labelled: DataFrame) -> QualityModel:
    """Fit on all rows (statistics, good, fold); without any, every score is one half."""
    width = len(statistics(b""))
    entries = labelled.select(F.posexplode("statistics").alias("at", "x")).groupBy("at").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).orderBy("at").collect()
    rng = np.random.default_rng(SEED)
    model = QualityModel(
        np.array([r["mean"] for r in entries] or np.zeros(width)),
        np.array([r["sd"] if r["sd"] > 1e-9 else 1.0 for r in entries] or np.ones(width)),
        rng.normal(size=(width, FEATURES)) / np.sqrt(width), rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if not entries:
        return model
    places = FEATURES + 1

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        x, fold = model.features(matrix(batch.column("statistics"))), batch.column("fold").to_numpy()
        with_good = np.hstack([x, batch.column("good").to_numpy()[:, None]])
        return np.vstack([x[fold == k].T @ with_good[fold == k] for k in range(FOLDS)])

    sums = matrix_sum(labelled, equations, FOLDS * places, places + 1).reshape(FOLDS, places, places + 1)

    def solved(total: np.ndarray) -> np.ndarray:
        # The last place of a row counts the documents; the constant is not penalised.
        penalty = PENALTY * max(total[-1, -2], 1.0) * np.append(np.ones(FEATURES), 1e-6) / FEATURES
        return np.linalg.solve(total[:, :-1] + np.diag(penalty), total[:, -1])

    unseen = np.array([solved(sums.sum(axis=0) - sums[k]) for k in range(FOLDS)])

    def held_scores(rows: pa.Array, fold: pa.Array) -> pa.Array:
        x = model.features(matrix(rows)) if len(rows) else np.zeros((0, places))
        return pa.array((x * unseen[fold.to_numpy()]).sum(axis=1))

    raw = F.round(F.arrow_udf(held_scores, "double")("statistics", "fold") * STEPS) / STEPS
    curve = labelled.select(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw)).alias("raw"), "good").groupBy(
        "raw").agg(F.avg("good").alias("label"), F.count("*").cast("double").alias("weight"))
    fit = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(curve)
    return model._replace(weights=solved(sums.sum(axis=0)), raw=fit.boundaries.toArray(),
                          calibrated=fit.predictions.toArray())


def held_out() -> Column:
    """A quarter of all documents, by id, whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def labelled_rows(known: DataFrame, labels: DataFrame) -> DataFrame:
    """(statistics, good, fold) of the documents (doc_id, statistics) that have a label.

    A document with several labels counts with their mean.
    """
    good = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.avg("quality").alias("good"))
    return known.join(good, "doc_id").select(
        "statistics", "good", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))


def quality_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it is held out, its score, and whether that reaches 0.7.

    Missing and empty texts are scored by their statistics like any other.
    """
    known = stored(docs.select("doc_id", document_statistics().alias("statistics")), "statistics")
    model = learn(stored(labelled_rows(known.filter(~held_out()), labels), "labelled"))
    return known.select("doc_id", held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches 0.7, with all their columns."""
    known = docs.select("doc_id", document_statistics().alias("statistics"))
    model = learn(stored(labelled_rows(known, labels), "labelled"))
    rows = docs.select(F.struct("*").alias("row"), document_statistics().alias("statistics"))
    return rows.filter(model.score() >= GOOD).select("row.*")
