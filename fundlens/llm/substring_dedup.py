"""Removal of long passages that an earlier document holds already.

Each document is cut, from its own text alone, into factors: runs of overlapping
50-word windows that share one anchor, the 8-word phrase with the smallest hash
within them. Equal passages are cut at the
same places in every document, so a factor is found in the index of all earlier
documents by its hash alone. Where a copied passage begins or ends inside a
factor, the windows of that factor are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import stored
from fundlens.llm.words import Words, slices, spans, windows

WINDOW = 50
ANCHOR = 8
NO_ID = 2 ** 63 - 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def parse(words: Words) -> tuple[np.ndarray, ...]:
    """Cut texts into factors: text number, first window, windows, anchor, hash.

    First windows are counted from the start of the batch.
    """
    hashes, text = words.hashes(), np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    if len(hashes) < WINDOW:
        empty = np.empty(0, np.int64)
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    anchors = sliding_minimum(windows(hashes, ANCHOR), WINDOW - ANCHOR + 1)
    text = text[:len(anchors)]
    whole = text == np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[WINDOW - 1:]
    cut = np.ones(len(anchors), bool)
    cut[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(anchors))
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    return (text[starts], starts, ends - starts, anchors[starts],
            spans(hashes, starts, ends + WINDOW - 1))


def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"))
        text, starts, counts, anchors, hashes = parse(words)
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(text)), batch.column("tie").take(pa.array(text)),
            pa.array((starts - words.first[text]).astype(np.int32)), pa.array(counts.astype(np.int32)),
            pa.array(anchors.view(np.int64)), pa.array(hashes.view(np.int64))],
            ["id", "tie", "start", "count", "anchor", "factor"])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` numbers each, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of the factors listed in start and count."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        owner = np.repeat(np.arange(batch.num_rows),
                          batch.column("start").value_lengths().to_numpy(zero_copy_only=False))
        starts = batch.column("start").flatten().to_numpy().astype(np.int64)
        counts = batch.column("count").flatten().to_numpy().astype(np.int64)
        at = ranges(starts + words.first[owner], counts)
        owner = np.repeat(owner, counts)
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(owner)), batch.column("tie").take(pa.array(owner)),
            pa.array((at - words.first[owner]).astype(np.int32)),
            pa.array(spans(words.hashes(), at, at + WINDOW).view(np.int64))],
            ["id", "tie", "start", "window"])


def without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop every word covered by a listed run of windows; join the rest by spaces."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        lengths = batch.column("start").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(batch.num_rows), lengths)
        starts = batch.column("start").flatten().to_numpy() + words.first[owner]
        ends = starts + batch.column("count").flatten().to_numpy() + WINDOW - 1
        depth = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, ends, -1)
        kept = np.cumsum(depth[:-1]) == 0
        data, texts = words.data.tobytes(), []
        begins, ends = words.starts.tolist(), words.ends.tolist()
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            texts.append(b" ".join([data[begins[i]:ends[i]]
                                    for i in (a + np.flatnonzero(kept[a:b])).tolist()]))
        removed = np.concatenate([[0], np.cumsum(~kept)])[words.first]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(removed)),
            pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without words in a 50-word window that a smaller doc_id also holds.

    Returns (doc_id, n_words, n_removed, kept), the kept words joined by one
    space. Passages are judged on the input, not on what is left of it. A missing
    text has no words; a missing doc_id counts as the largest.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    keyed = rows.select("id", "tie", "text")
    parsed = stored(keyed.mapInArrow(
        factors, "id long, tie long, start int, count int, anchor long, factor long"), "factors")

    first = parsed.groupBy("factor").agg(F.min("id").alias("first"))
    shared = parsed.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.min("factor").alias("one"),
        F.max("factor").alias("other")).filter("low < high")
    known = stored(parsed.join(shared, "anchor").join(first, "factor").select(
        "id", "tie", "start", "count", "first", (F.col("one") < F.col("other")).alias("varied")),
        "known-factors")
    copied = known.filter("id > first").select("id", "tie", "start", "count")

    # Where one anchor has several factors, passages end inside them.
    partly = known.filter("id = first and varied").groupBy("id", "tie").agg(
        F.collect_list(F.struct("start", "count")).alias("open"))
    single = stored(keyed.join(partly, ["id", "tie"]).select(
        "id", "tie", "text", F.col("open.start").alias("start"), F.col("open.count").alias("count"))
        .mapInArrow(single_windows, "id long, tie long, start int, window long"), "windows")
    earlier = single.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    found = (single.join(earlier.filter("first < last"), "window").filter("id > first")
             .select("id", "tie", "start", F.lit(1).alias("count")))
    gone = copied.union(found).groupBy("id", "tie").agg(
        F.collect_list(F.struct("start", "count")).alias("gone"))
    return rows.join(gone, ["id", "tie"], "left").select(
        "doc_id", "text", F.col("gone.start").alias("start"), F.col("gone.count").alias("count")
    ).mapInArrow(without_passages, "doc_id long, n_words long, n_removed long, kept string")


def passage_table(docs: DataFrame) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of what is left."""
    return drop_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
