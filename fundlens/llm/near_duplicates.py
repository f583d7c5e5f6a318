"""Near-duplicate documents by an LSH forest over MinHash signatures.

A text becomes the set of its five-word shingles. Its signature is read in several
orders, the trees of the forest. Sorted by such an order, texts that share a long
prefix are neighbours: a region is a stretch of neighbours whose common prefix is
as short as its number of texts allows, so dense regions are cut deeper than thin
ones. Within a region, texts with similar signatures form clusters; these are the
same in every tree, so each is compared on the full sets only once. Links between
similar sets join documents into groups.

Cutting deeper can part similar texts, for example among many that share a template.
Texts from stretches that had to be cut are therefore also searched by their rarest
shingles, of which two similar sets always share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.components import connected_components
from fundlens.llm.key_filter import likely_partners
from fundlens.llm.storage import stored
from fundlens.llm.words import Words, mix, slices, spans

SHINGLE = 5
SIMILAR = 75
TREES, DEPTH = 8, 8
# Texts in a region. Larger stretches are cut at a longer prefix.
REGION = 1024
# Texts whose shingles tell which ones are common, and how many of these are told apart.
SAMPLE, COMMON = 5000, 2 ** 17
# Signatures agree in at least this share of places if sets are similar; the sets
# decide. Four standard deviations below the threshold.
LIKELY = 0.53
NO_ID = 2 ** 63 - 1


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after the other, and offsets."""
    counts = np.diff(words.first)
    number = np.where(counts >= SHINGLE, counts - SHINGLE + 1, (counts > 0).astype(np.int64))
    text = np.repeat(np.arange(len(counts)), number)
    starts = np.arange(number.sum()) + np.repeat(words.first[:-1] - number.cumsum() + number, number)
    values = spans(words.hashes(), starts, np.minimum(starts + SHINGLE, words.first[text + 1]))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash signature per text, 32 bits a place; texts must not be empty."""
    out = np.empty((len(offsets) - 1, TREES * DEPTH), np.uint32)
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
    for place, factor in enumerate(factors):
        least = np.minimum.reduceat((values ^ factor) * factor, offsets[:-1])
        out[:, place] = least >> np.uint64(32)
    return out


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two sums that identify the set, and signature of each text."""
    for batch in slices(batches):
        values, offsets = shingle_sets(Words(batch.column("text"), lower=True))
        size = np.diff(offsets)
        full = np.flatnonzero(size)
        places, marks = [None] * len(size), [None] * len(size)
        sums = np.zeros((2, len(size)), np.uint64)
        if len(full):
            bounds = np.append(offsets[:-1][full], len(values))
            for row, signature in zip(full, signatures(values, bounds), strict=True):
                places[row] = signature.view(np.int32)
                marks[row] = signature.astype(np.uint8).tobytes()
            for k in range(2):
                sums[k, full] = np.add.reduceat(mix(values + np.uint64(k)), bounds[:-1])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("id"), batch.column("tie"), pa.array(size),
            pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
            pa.array(places, pa.list_(pa.int32())), pa.array(marks, pa.binary())],
            ["doc_id", "id", "tie", "n", "s1", "s2", "signature", "marks"])


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar ones of ``n`` texts, found breadth first.

    ``similar`` tells which of some texts a text is similar to. Texts that are
    connected already are not compared again, so a large group of near copies
    takes few comparisons.
    """
    left, out = np.arange(n), []
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            text = queue.pop()
            hit = similar(text, left)
            found = left[hit].tolist()
            out += [(text, other) for other in found]
            queue += found
            left = left[~hit]
    return out


def sizes_allow(sizes: np.ndarray, text: int, others: np.ndarray) -> np.ndarray:
    """Whether sets of such sizes can be similar at all."""
    return (100 * np.minimum(sizes[others], sizes[text])
            >= SIMILAR * np.maximum(sizes[others], sizes[text]))


def clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cluster, id, tie): texts of a region that similar signatures connect.

    A cluster is named by its members, so it has the same name in every region.
    Clusters within one component have nothing to add.
    """
    for batch in batches:
        members = batch.column("members")
        ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
        ids, ties, sizes, marks, known = members.flatten().flatten()
        ids, ties, sizes, known = ids.to_numpy(), ties.to_numpy(), sizes.to_numpy(), known.to_numpy()
        marks = np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)
        group = np.arange(len(ids))
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            size, mark = sizes[start:end], marks[start:end]
            for a, b in spanning_links(end - start, lambda text, others, size=size, mark=mark: (
                    sizes_allow(size, text, others)
                    & ((mark[others] == mark[text]).sum(axis=1) >= LIKELY * TREES * DEPTH))):
                group[start + b] = group[start + a]
        name = np.zeros(len(ids), np.uint64)
        np.add.at(name, group, mix(mix(ids.view(np.uint64)) + ties.view(np.uint64)))
        low, high = known.copy(), known.copy()
        np.minimum.at(low, group, known)
        np.maximum.at(high, group, known)
        kept = np.flatnonzero((low < high)[group])
        yield pa.RecordBatch.from_arrays([
            pa.array(name[group[kept]].view(np.int64)), pa.array(ids[kept]), pa.array(ties[kept])],
            ["cluster", "id", "tie"])


def cluster_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and cluster it belongs to, with its set."""
    for batch in slices(batches):
        values, offsets = shingle_sets(Words(batch.column("text"), lower=True))
        # 40 bits tell the shingles of one cluster apart.
        data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
        sets = [data[a * 5:b * 5] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                                                  strict=True)]
        names = batch.column("clusters")
        owner = pa.array(np.repeat(np.arange(batch.num_rows),
                                   names.value_lengths().to_numpy(zero_copy_only=False)))
        yield pa.RecordBatch.from_arrays([
            names.flatten(), batch.column("id").take(owner), pa.array(sets, pa.binary()).take(owner)],
            ["cluster", "id", "shingles"])


def links_in_cluster(texts: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect all texts of a cluster whose full sets are similar."""
    raw = [np.frombuffer(s, np.uint8).reshape(-1, 5) for s in texts["shingles"]]
    sizes = np.array([len(x) for x in raw])
    wide = np.zeros((sizes.sum(), 8), np.uint8)
    wide[:, :5] = np.concatenate(raw)
    shingles = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)[1]
    ends = sizes.cumsum()
    marked = np.zeros(shingles.max() + 1, bool)

    def similar(text: int, others: np.ndarray) -> np.ndarray:
        hit = sizes_allow(sizes, text, others)
        near = others[hit]
        if len(near):
            own = shingles[ends[text] - sizes[text]:ends[text]]
            marked[own] = True
            before = sizes[near].cumsum() - sizes[near]
            at = np.arange(sizes[near].sum()) + np.repeat(ends[near] - sizes[near] - before, sizes[near])
            common = np.add.reduceat(marked[shingles[at]].astype(np.int64), before)
            marked[own] = False
            hit[hit] = 100 * common >= SIMILAR * (sizes[near] + sizes[text] - common)
        return hit

    ids = texts["id"].to_numpy()
    return pd.DataFrame([(ids[a], ids[b]) for a, b in spanning_links(len(texts), similar)],
                        columns=["a", "b"], dtype="int64")


def regions(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(region, id, tie): stretches of neighbours in each tree, two texts at least.

    Also returns (id, tie) of the texts from stretches too large for one region, if any.

    Texts that share a prefix too common for one region are told apart by the next
    place. Those that agree in a whole tree are dealt to several regions, each of
    which also gets the smallest of them.
    """
    trees = F.array(*[F.slice("signature", tree * DEPTH + 1, DEPTH) for tree in range(TREES)])
    left, found = texts.select("id", "tie", F.posexplode(trees).alias("tree", "places")), []
    crowded = None
    for depth in range(1, DEPTH + 1):
        left = left.withColumn("region", F.xxhash64("tree", F.slice("places", 1, depth)))
        counts = left.groupBy("region").agg(
            F.count("*").alias("n"), F.min("tree").alias("tree"), F.min(F.struct("id", "tie")).alias("head"),
            F.sum(F.xxhash64("id", "tie").cast("decimal(20,0)")).alias("members")).filter("n > 1")
        counts = stored(counts, "regions")
        # A region with the same texts as one of another tree has nothing to add.
        fit = counts.filter(F.col("n") <= REGION).groupBy("n", "members").agg(
            F.min("region").alias("region"))
        found.append(left.join(fit.select("region"), "region").select("region", "id", "tie"))
        wide = counts.filter(F.col("n") > REGION).select("region", "n", "head")
        if not wide.limit(1).count():
            return union(found), crowded
        left = stored(left.join(wide.select("region"), "region")
                      .select("id", "tie", "tree", "places", "region"), "wide-regions")
        if crowded is None:
            crowded = left.select("id", "tie").distinct()
    parts = F.ceil(F.col("n") * 2 / REGION)
    is_head = (F.col("id") == F.col("head.id")) & (F.col("tie") == F.col("head.tie"))
    part = F.explode(F.when(is_head, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id", "tie"), parts))))
    found.append(left.join(wide, "region").select("region", "id", "tie", part.alias("part"))
                 .select(F.xxhash64("region", "part").alias("region"), "id", "tie"))
    return union(found), crowded


def all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, _ = shingle_sets(Words(batch.column("text"), lower=True))
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["shingle"])


def rarest_shingles(common: np.ndarray, ranks: np.ndarray) -> Callable:
    """Makes (shingle, id, tie, component, leads) of the rarest shingles of each text.

    Of two similar sets, the larger has at most a quarter of its shingles for itself,
    and the smaller at most a seventh. One more than that many, taken in the same order
    from both, must therefore have a shingle in common. ``leads`` marks those that the
    text needs as the smaller one. ``common`` are sorted shingles that come late in the
    order, by their rank.
    """
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, offsets = shingle_sets(Words(batch.column("text"), lower=True))
            sizes = np.diff(offsets)
            text = np.repeat(np.arange(len(sizes)), sizes)
            rank = np.zeros(len(values), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, values), len(common) - 1)
                rank = np.where(common[at] == values, ranks[at], 0)
            values = values[np.lexsort((values, rank, text))]
            place = np.arange(len(values)) - offsets[text]
            larger = sizes + 1 + (-SIMILAR * sizes) // 100
            smaller = sizes + 1 + (-2 * SIMILAR * sizes) // (100 + SIMILAR)
            kept = np.flatnonzero(place < larger[text])
            owner = text[kept]
            yield pa.RecordBatch.from_arrays([
                pa.array(values[kept].view(np.int64)),
                *[batch.column(name).take(pa.array(owner)) for name in ("id", "tie", "component")],
                pa.array(place[kept] < smaller[owner])], ["shingle", "id", "tie", "component", "leads"])
    return take


def exact_regions(texts: DataFrame) -> DataFrame:
    """(region, id, tie) such that all similar texts of different components meet in one.

    Texts (id, tie, text, component) meet at each of their rarest shingles. Where more
    than a region holds meet, they are dealt to blocks, and every two blocks are a region.
    """
    share = F.pmod(F.xxhash64("id", "tie"), F.lit(-(-texts.count() // SAMPLE) or 1))
    common = (texts.filter(share == 0).mapInArrow(all_shingles, "shingle long").groupBy("shingle").count()
              .filter("count > 2").orderBy(F.desc("count"), "shingle").limit(COMMON).toPandas())
    shingles = common["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    places = stored(texts.mapInArrow(rarest_shingles(shingles[order], len(order) - order),
                                     "shingle long, id long, tie long, component long, leads boolean"),
                    "rarest-shingles")
    met = places.groupBy("shingle").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id", "tie").cast("decimal(38,0)")).alias("members"),
        F.min("component").alias("low"), F.max("component").alias("high"), F.max("leads").alias("leads"))
    met = met.filter("leads and low < high").groupBy("n", "members").agg(F.min("shingle").alias("shingle"))
    blocks = F.when(F.col("n") > REGION, F.ceil(F.col("n") * 2 / REGION)).otherwise(F.lit(1))
    dealt = places.join(met.select("shingle", blocks.alias("blocks")), "shingle").select(
        "shingle", "id", "tie", "blocks", F.pmod(F.xxhash64("id", "tie"), "blocks").alias("block"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("block")))
    return dealt.select("shingle", "id", "tie", "block", F.explode(others).alias("other")).select(
        F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")).alias("region"),
        "id", "tie")


def links_in_regions(rows: DataFrame, texts: DataFrame, near: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts (id, tie, n, marks, component) that share a region."""
    near = near.join(texts, ["id", "tie"]).groupBy("region").agg(
        F.collect_list(F.struct("id", "tie", "n", "marks", "component")).alias("members")).select("members")
    near = stored(near.mapInArrow(clusters, "cluster long, id long, tie long").distinct().groupBy(
        "id", "tie").agg(F.collect_list("cluster").alias("clusters")), "clusters")
    return (likely_partners(rows.select("id", "tie", "text"), near, ["id", "tie"]).join(near, ["id", "tie"])
            .mapInArrow(cluster_sets, "cluster long, id long, shingles binary")
            .groupBy("cluster").applyInPandas(links_in_cluster, "a long, b long"))


def union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, tie, n_shingles, component_id, kept) for every document.

    Documents whose sets overlap by 75 % or more are linked; component_id is the
    smallest doc_id reachable by links, and that document is kept. Documents
    without words are linked with nothing. Equal sets are one text here, so copies
    are not compared with each other. tie is a hash of the text. Rows without a
    doc_id count as one document with the largest id.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    made = stored(rows.mapInArrow(
        sketches, "doc_id long, id long, tie long, n long, s1 long, s2 long, signature array<int>, "
        "marks binary"), "sketches")
    texts = made.filter("n > 0").groupBy("s1", "s2").agg(
        F.min(F.struct("id", "tie")).alias("first"), F.first("n").alias("n"),
        F.first("signature").alias("signature"), F.first("marks").alias("marks"))
    texts = stored(texts.select("s1", "s2", "first.id", "first.tie", "n", "signature", "marks"), "texts")

    near, crowded = regions(texts)
    sets = texts.select("id", "tie", "n", "marks")
    links = links_in_regions(rows, sets.withColumn("component", F.col("id")), near)
    # A document leads to the first one with its set.
    copies = made.filter("n > 0").select("id", "s1", "s2").join(
        texts.select("s1", "s2", F.col("id").alias("first")), ["s1", "s2"]).select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.union(copies))
    if crowded is not None:
        crowded = stored(crowded.join(groups, "id", "left").select(
            "id", "tie", F.coalesce("component", "id").alias("component")), "crowded")
        near = exact_regions(likely_partners(rows.select("id", "tie", "text"), crowded, ["id", "tie"]).join(
            crowded, ["id", "tie"]))
        links = links_in_regions(rows, sets.join(crowded, ["id", "tie"]), near)
        groups = connected_components(links.union(groups.select("id", "component")))
    component = F.coalesce("component", "id")
    return made.join(groups, "id", "left").select(
        "doc_id", "tie", F.col("n").alias("n_shingles"),
        F.when(component < NO_ID, component).alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_table(docs: DataFrame) -> DataFrame:
    """Per document: size of its shingle set, its group, and whether it stays."""
    return near_duplicate_groups(docs.select("doc_id", "text")).drop("tie")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``.

    Rows that repeat a doc_id are one document and stay or go together.
    """
    gone = near_duplicate_groups(docs.select("doc_id", "text")).filter(~F.col("kept")).select(
        F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("gone")), "left_anti").select("row.*")
