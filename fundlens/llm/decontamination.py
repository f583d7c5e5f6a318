"""Find passages of evaluation benchmarks in training documents.

Benchmark items are cut into phrases of ten words. Every batch of documents, a
shard of the corpus, gets an FM-index over its words, which all phrases are
searched in at once. Only stretches of words that all occur in the benchmark can
hold a phrase, so only these are indexed. Overlapping hits are merged into spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.fm_index import FMIndex
from fundlens.llm.words import Words, slices

PHRASE = 10
# Everything in ASCII but digits and letters, which are in lower case by then.
SEPARATORS = (*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))
# Items are searched for in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20
FOUND = "struct<n_words:bigint,start:array<int>,end:array<int>,items:array<string>>"


@dataclass
class Phrases:
    """A block of benchmark items: its vocabulary, distinct phrases and who has them."""

    vocabulary: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @staticmethod
    def of(items: list[tuple[str | None, str]]) -> Phrases:
        words = Words(pa.array([text for _, text in items], pa.string()), SEPARATORS, lower=True)
        hashes = words.hashes()
        vocabulary, symbols = np.unique(hashes, return_inverse=True)
        known: dict[tuple, set] = {}
        for (item, _), a, b in zip(items, words.first[:-1], words.first[1:], strict=True):
            for start in range(a, max(a + (b > a), b - PHRASE + 1)):
                phrase = tuple((symbols[start:min(b, start + PHRASE)] + 1).tolist())
                known.setdefault(phrase, set()).add(item)
        table = np.zeros((len(known), PHRASE), np.int64)
        for row, phrase in enumerate(known):
            table[row, :len(phrase)] = phrase
        return Phrases(vocabulary, table, (table > 0).sum(axis=1),
                       [sorted(x for x in ids if x is not None) for ids in known.values()])

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, number of its first word) of all hits in a batch of texts."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(words.starts) or not len(self.phrases):
            return none
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        # Stretches of known words within a text, at least as long as some phrase.
        cut = ~known
        begins = known.copy()
        begins[1:] &= cut[:-1]
        edges = words.first[(words.first > 0) & (words.first < len(known))]
        begins[edges] = known[edges]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return none
        lengths = np.add.reduceat(known.astype(np.int64), starts)
        long = lengths >= self.lengths.min()
        starts, lengths = starts[long], lengths[long]
        if not len(starts):
            return none
        # Symbol 0 ends each stretch; places maps the indexed text back to words.
        total = lengths + 1
        places = np.repeat(starts - total.cumsum() + total, total) + np.arange(total.sum())
        text = at[np.minimum(places, len(at) - 1)] + 1
        text[total.cumsum() - 1] = 0
        phrase, position = FMIndex(text, len(self.vocabulary)).search(
            self.phrases, self.lengths)
        return phrase, places[position]


def find(batch: pa.RecordBatch, phrases: Phrases) -> pa.Array:
    """Merged spans of words and the items found, joined to those found before."""
    words = Words(batch.column("text"), SEPARATORS, lower=True)
    phrase, start = phrases.occurrences(words)
    text = np.searchsorted(words.first, start, "right") - 1
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + phrases.lengths[phrase], -1)
    items: list[set] = [set() for _ in range(batch.num_rows)]
    for t, p in np.unique(np.stack([text, phrase]), axis=1).T.tolist():
        items[t].update(phrases.items[p])
    if "found" in batch.schema.names:
        for t, found in enumerate(batch.column("found").to_pylist()):
            np.add.at(change, np.array(found["start"], int) + words.first[t], 1)
            np.add.at(change, np.array(found["end"], int) + words.first[t], -1)
            items[t].update(found["items"])
    hit = np.concatenate([[False], change.cumsum() > 0, [False]])
    # A span ends with its text, even if the next text begins with one.
    flips = hit[1:] != hit[:-1]
    begins, ends = np.flatnonzero(flips & hit[1:]), np.flatnonzero(flips & hit[:-1])
    starts, stops = [[] for _ in items], [[] for _ in items]
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        t = int(np.searchsorted(words.first, a, "right")) - 1
        while a < b:
            end = min(b, int(words.first[t + 1]))
            if end > a:
                starts[t].append(a - int(words.first[t]))
                stops[t].append(end - int(words.first[t]))
            a, t = end, t + 1
    return pa.StructArray.from_arrays([
        pa.array(np.diff(words.first), pa.int64()), pa.array(starts, pa.list_(pa.int32())),
        pa.array(stops, pa.list_(pa.int32())),
        pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        ["n_words", "start", "end", "items"])


def blocks(benchmark: DataFrame):
    """The benchmark's items in blocks of bounded size, one at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        text = row["text"] or ""
        if block and size + len(text) > BLOCK_BYTES:
            yield Phrases.of(block)
            block, size = [], 0
        block.append((row["item_id"], text))
        size += len(text)
    yield Phrases.of(block)


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, column: str = "found") -> DataFrame:
    """Add a struct (n_words, start, end, items) to every document.

    start and end bound the spans of words that belong to an occurrence of ten
    consecutive words of an item, or of the whole of a shorter item; items are the
    sorted ids found. Missing and empty texts have no words and no spans. An item
    without an id marks words but is not listed. Each block of the benchmark is
    sent to the tasks on its own and adds to what the blocks before have found.
    """
    spark = docs.sparkSession
    found = None
    for block in blocks(benchmark):
        shared = spark.sparkContext.broadcast(
            (block.vocabulary, block.phrases, block.lengths, block.items))

        def search(*columns: pa.Array, shared=shared) -> pa.Array:
            batch = pa.RecordBatch.from_arrays(list(columns), ["text", "found"][:len(columns)])
            phrases = Phrases(*shared.value)
            return pa.concat_arrays([find(part, phrases) for part in slices([batch])])

        if found is None:
            found = F.arrow_udf(lambda text, search=search: search(text), FOUND)(F.col("text"))
        else:
            found = F.arrow_udf(lambda text, before, search=search: search(text, before), FOUND)(
                F.col("text"), found)
    return docs.withColumn(column, found)


def contamination_table(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words in benchmark passages, and the items they are from."""
    found = mark_benchmark(docs.select("doc_id", "text"), benchmark).select("doc_id", "found.*")
    hit = F.aggregate(F.zip_with("start", "end", lambda a, b: (b - a).cast("long")),
                      F.expr("0L"), lambda s, x: s + x)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return mark_benchmark(rows, benchmark).filter(F.size("found.start") == 0).select("row.*")
