"""Incremental removal of lines that earlier documents hold already.

The index has two parts. An exact reference table has one row per line key and
document. A sharded set of cuckoo filters answers which keys may be in it, so
that of a new batch only the few possibly known keys are joined with the table.
Documents can be deleted again: their references go, and keys that nobody
refers to any more leave the filters.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.cuckoo import build, contains, from_bytes, remove, to_bytes
from fundlens.llm.storage import stored

SHORTEST = 10
SHARDS = 256
NO_ID = 2 ** 63 - 1
EDGE = " \t\n\x0b\x0c\r"
REFERENCES = "k1 long, k2 long, id long, batch string"
FILTERS = "shard int, batch string, tags binary"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(line, F.lit(EDGE)), capitals, capitals.lower())


def references(docs: DataFrame) -> DataFrame:
    """The lines that count, (k1, k2, id, tie, line): two hashes of the key, the document.

    A missing doc_id counts as the largest. tie tells rows of one doc_id apart.
    """
    lines = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                        F.xxhash64("text").alias("tie"),
                        F.posexplode(F.split("text", "\n")).alias("line", "value"))
    key = line_key(F.col("value"))
    return (lines.select("id", "tie", "line", key.alias("key"))
            .filter(F.char_length("key") >= SHORTEST)
            .select(F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"),
                    "id", "tie", "line"))


def shard_of(key: str = "k2") -> Column:
    return F.pmod(F.col(key), F.lit(SHARDS)).cast("int")


@dataclass(frozen=True)
class LineIndex:
    """Lines of the documents taken in so far. Every change gives a new index."""

    table: DataFrame
    filters: DataFrame

    @staticmethod
    def empty(spark: SparkSession) -> LineIndex:
        return LineIndex(spark.createDataFrame([], REFERENCES), spark.createDataFrame([], FILTERS))

    def insert(self, docs: DataFrame) -> LineIndex:
        """Take in documents; each batch adds a filter of its own to every shard."""
        batch = uuid.uuid4().hex
        new = stored(references(docs).select("k1", "k2", "id", F.lit(batch).alias("batch")).distinct(),
                     "line-references")

        def filter_of(keys: pd.DataFrame) -> pd.DataFrame:
            table = build(keys["k1"].to_numpy().view(np.uint64))
            return pd.DataFrame({"shard": keys["shard"].iloc[:1], "batch": batch, "tags": [to_bytes(table)]})

        filters = (new.select("k1", "k2").distinct().withColumn("shard", shard_of())
                   .groupBy("shard").applyInPandas(filter_of, FILTERS))
        return LineIndex(self.table.union(new), self.filters.union(stored(filters, "line-filters")))

    def delete(self, ids: DataFrame) -> LineIndex:
        """Forget the documents whose id is in column ``id`` of ``ids``.

        A key leaves only the filter of a batch that took it in and no longer holds it.
        Other filters may seem to hold it, but removing it there would lose another key.
        """
        kept = stored(self.table.join(ids, "id", "left_anti").select("k1", "k2", "id", "batch"),
                      "line-references")
        held = ["k1", "k2", "batch"]
        gone = (self.table.join(ids, "id", "left_semi").select(*held).distinct()
                .join(kept, held, "left_anti").withColumn("shard", shard_of()))

        def without(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            tables = []
            for batch, tags in zip(filters["batch"], filters["tags"], strict=True):
                own = keys.loc[keys["batch"] == batch, "k1"].to_numpy().view(np.uint64)
                tables.append(to_bytes(remove(from_bytes(tags), own)))
            return pd.DataFrame({"shard": filters["shard"], "batch": filters["batch"], "tags": tables})

        filters = gone.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(
            without, FILTERS)
        return LineIndex(kept, stored(filters, "line-filters"))

    def first_holders(self, keys: DataFrame) -> DataFrame:
        """(k1, k2, holder): the smallest document holding each known one of ``keys``."""
        def maybe_known(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            values, hit = keys["k1"].to_numpy().view(np.uint64), np.zeros(len(keys), bool)
            for tags in filters["tags"]:
                hit |= contains(from_bytes(tags), values)
            return keys.loc[hit, ["k1", "k2"]]

        maybe = (keys.select("k1", "k2", shard_of().alias("shard")).groupBy("shard")
                 .cogroup(self.filters.groupBy("shard"))
                 .applyInPandas(maybe_known, "k1 long, k2 long"))
        held = self.table.groupBy("k1", "k2").agg(F.min("id").alias("holder"))
        return held.join(maybe, ["k1", "k2"])


def without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the lists of dropped line numbers to the texts."""
    for batch in batches:
        counts, dropped, kept = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist(),
                              strict=True):
            lines = text.split("\n")
            gone = set(gone or ())
            counts.append(len(lines))
            dropped.append(len(gone))
            kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
             pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "kept"])


def drop_known_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """Documents without the lines that a smaller document holds.

    Smaller documents are looked for among ``docs`` and in ``index``. Returns
    (doc_id, n_lines, n_dropped, kept); a missing text is one empty line.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = stored(references(docs), "lines")
    keys = lines.groupBy("k1", "k2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    if index is not None:
        keys = stored(keys, "line-keys")
        keys = (keys.join(index.first_holders(keys), ["k1", "k2"], "left")
                .withColumn("first", F.least("first", "holder")))
    repeated = keys.filter(F.col("first") < F.col("last")).select("k1", "k2", "first")
    gone = (lines.join(repeated, ["k1", "k2"]).filter(F.col("id") > F.col("first"))
            .groupBy("id", "tie").agg(F.collect_list("line").alias("gone")))
    rows = docs.withColumn("id", F.coalesce("doc_id", F.lit(NO_ID))).withColumn(
        "tie", F.xxhash64("text"))
    # Equal rows appear once in the lists, so their line numbers must not add up.
    gone = gone.withColumn("gone", F.array_distinct("gone"))
    return rows.join(gone, ["id", "tie"], "left").select("doc_id", "text", "gone").mapInArrow(
        without_lines, "doc_id long, n_lines long, n_dropped long, kept string")


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate a corpus in two batches by rising id, as it would arrive.

    The second batch is held against the index of the first. As later documents
    never take a line from earlier ones, the result is that of a single batch.
    """
    middle = docs.select(F.percentile_approx("doc_id", 0.5)).first()[0]
    if middle is None:
        return drop_known_lines(docs)
    early = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    index = LineIndex.empty(docs.sparkSession).insert(docs.filter(early).select("doc_id", "text"))
    return drop_known_lines(docs.filter(early)).union(drop_known_lines(docs.filter(~early), index))


def line_table(docs: DataFrame) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of what is left."""
    return deduplicate_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256)
        .alias("kept_sha256"))
