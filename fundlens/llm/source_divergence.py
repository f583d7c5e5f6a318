"""Which words set each source of a language apart, and from which other sources.

Texts are split as bytes: one translation lower-cases letters and blanks everything
between words. Word counts per source become shares in steps of a billionth, with one
occurrence added to each word, and shares are compared by their squared difference over
the expected share. All of it is whole-number arithmetic.

Most words are missing from most sources. Two sources are therefore compared as if they
shared no word, which takes only how often each count occurs in either, and then
corrected for the words that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.byte_words import counted_words
from fundlens.llm.storage import stored

LEAST_DOCUMENTS = 3
MOST_TERMS = 200
# Letters become lower case, every other ASCII character a blank; the rest stays.
PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# Words of documents that a task adds up before it hands them on.
HELD = 1 << 20
# Pairs of sources that are compared at a time.
PAIRS = 1 << 20
GROUP = ["lang", "source"]


def document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): occurrences and documents of each word, in part sums."""
    groups: dict[tuple[str, str], int] = {}
    group, terms, counts = [], [], []

    def added_up() -> pa.RecordBatch:
        table = pa.table({"group": pa.array(group, pa.int32()), "term": pa.array(terms, pa.binary()),
                          "n": pa.array(counts, pa.int64())})
        table = table.group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
        at = table.column("group").combine_chunks()
        langs, sources = (pa.array(names, pa.string()) for names in zip(*groups, strict=True))
        return pa.RecordBatch.from_arrays([
            langs.take(at), sources.take(at), table.column("term").combine_chunks().cast(pa.string()),
            *[table.column(name).combine_chunks() for name in ("n_sum", "n_count")]],
            ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        names = zip(*[batch.column(name).to_pylist() for name in GROUP], strict=True)
        for text, name in zip(texts, names, strict=True):
            found = counted_words(text.as_py().translate(PLAIN))
            if found:
                terms += found.keys()
                counts += found.values()
                group += [groups.setdefault(name, len(groups))] * len(found)
            if len(terms) >= HELD:
                yield added_up()
                groups, group, terms, counts = {}, [], [], []
    if terms:
        yield added_up()


def share(n: str, total: str) -> Column:
    """One more than the billionths of ``total`` that ``n`` occurrences and one more make."""
    return F.expr(f"1 + (1000000000 * (cast({n} as decimal(20, 0)) + 1)) div {total}")


def gap(p: str, q: str) -> Column:
    """How far share ``p`` is from the expected share ``q``."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})")


def word_gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, other, value): corrections for words that two sources share.

    A row holds the sources of one word with its share there (p) and the share of a
    missing word (none). Only sums over many words leave the task.
    """
    for batch in batches:
        members = batch.column("members")
        number = members.value_lengths().to_numpy(zero_copy_only=False)
        names, p, none = members.flatten().flatten()
        names = names.dictionary_encode()
        code, p, none = names.indices.to_numpy(), p.to_numpy(), none.to_numpy()
        langs = batch.column("lang").dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), number)
        first, many = np.repeat(number.cumsum() - number, number), np.repeat(number, number)
        before, start = many.cumsum(), 0
        while start < len(code):
            done = before[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(before, done + PAIRS, "right")))
            one = np.repeat(np.arange(start, stop), many[start:stop])
            other = np.arange(len(one)) - np.repeat(before[start:stop] - many[start:stop] - done,
                                                    many[start:stop]) + first[one]
            one, other = one[one != other], other[one != other]
            start = stop
            if not len(one):
                continue
            value = (word_gaps(p[one], p[other]) - word_gaps(p[one], none[other])
                     - word_gaps(none[one], p[other]) + word_gaps(none[one], none[other]))
            size = len(names.dictionary)
            pair = (lang[one].astype(np.int64) * size + code[one]) * size + code[other]
            order = np.argsort(pair, kind="stable")
            pair, value = pair[order], value[order]
            starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            pair = pair[starts]
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(pair // size // size)),
                names.dictionary.take(pa.array(pair // size % size)), names.dictionary.take(pa.array(pair % size)),
                pa.array(np.add.reduceat(value, starts))], ["lang", "source", "other", "value"])


def kept_words(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, everywhere): words in enough documents of their language."""
    counts = docs.mapInArrow(document_words, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    return counts.withColumns({
        "everywhere": F.sum("n").over(of_term), "docs": F.sum("docs").over(of_term)}).filter(
        F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


def pair_values(words: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("none_there"),
                          F.col("n_terms").alias("terms_there"))
    absent = groups.join(other, "lang").filter("source <> item").select(
        *GROUP, "item", F.when(F.col("v") > 0, F.expr("v - n_terms - terms_there") * gap(
            "none", "none_there")).otherwise(F.lit(0)).alias("value"))
    alone = words.groupBy(*GROUP, "p", "none").agg(F.count("*").alias("m")).join(other, "lang").filter(
        "source <> item").select("lang", F.explode(F.array(
            F.struct("source", "item", (F.col("m") * gap("p", "none_there")).alias("value")),
            F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                     (F.col("m") * gap("none_there", "p")).alias("value")))).alias("pair")).select(
        "lang", "pair.*")
    both = words.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "p", "none")).alias("members")).filter(F.size("members") > 1).select(
        "lang", "members").mapInArrow(shared_words, "lang string, source string, other string, value long")
    return absent.union(alone).union(both).groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def divergence_table(docs: DataFrame) -> DataFrame:
    """How each source differs from the other sources of its language, and by which words.

    Part ``pair`` holds every other source of the language, part ``term`` the words more
    common in the source than in its language, the first 200 by value. Missing texts,
    languages and sources count as empty strings. Each row is a document. A word's list
    of sources is as long as the number of sources, of which the result holds every pair.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text")])
    words = stored(kept_words(docs), "kept-words")
    langs = words.groupBy("lang").agg(F.countDistinct("term").alias("v"), F.sum("n").alias("n_lang"))
    held = words.groupBy(*GROUP).agg(F.count("*").alias("n_terms"), F.sum("n").alias("n_group"))
    groups = docs.select(*GROUP).distinct().join(langs, "lang", "left").join(held, GROUP, "left").fillna(0)
    groups = stored(groups.withColumns({
        "total": F.expr("n_group + v"), "all": F.expr("n_lang + v")}).withColumn(
        "none", F.when(F.col("v") > 0, share("0", "total"))), "sources")
    words = words.join(groups.select(*GROUP, "total", "all", "none"), GROUP).withColumn("p", share("n", "total"))
    best = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")

    pairs = pair_values(words, groups).select(*GROUP, F.lit("pair").alias("part"), "item", "value").withColumn(
        "rank", F.row_number().over(best))
    terms = words.withColumn("q", share("everywhere", "all")).filter("p > q").select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value")).withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= MOST_TERMS)
    return pairs.union(terms)
