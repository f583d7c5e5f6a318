"""Mix the sources of a corpus to target weights.

A source is cut into blocks of documents by a seeded hash. Its target, in words,
becomes an exact quota of blocks: whole passes over the source first, then
blocks in permuted order, and within the last block single documents. A tree
then splits the drawn blocks among the output shards: each node orders its blocks
at random and hands the first half to its left child. The numbers of blocks per
source on either side thus follow the multivariate hypergeometric distribution,
and no block is drawn twice. Rows are shuffled within their shard last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; none in a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words per source from (source, size, docs), one row per source.

    Weights repeat over the sources in code-point order, null last. A target
    stops at ``most`` times its source's size and the excess is dealt again by
    weight. The outcome is target = least(most * size, level * weight): sources
    sorted by the level at which they fill up, the common level follows from
    sums over those filled before. The table has a row per source only.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_fill = Window.orderBy("fill", F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("weight", weight)
            .withColumn("fill", most * F.col("size") / F.col("weight"))
            .withColumn("all_words", F.sum("size").over(everything)))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("level", (
        F.col("all_words") - most * F.coalesce(F.sum("size").over(before), F.lit(0)))
        / F.sum("weight").over(onward))
    # The first source that does not fill up at its own level sets the level of all;
    # later ones give lower levels.
    rows = rows.withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"),
                                                 F.col("level"))).over(everything))
    return rows.select("source", F.col("size").alias("source_size"), "docs", F.least(
        most * F.col("size").cast("double"),
        F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def split_among_shards(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal drawn blocks to ``shards`` (a power of two) by the splitting tree."""
    assert shards & (shards - 1) == 0, "the number of shards must be a power of two"
    blocks = blocks.withColumn("shard", F.lit(0))
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "pass"),
                             "source", "block", "pass")
        rank, size = F.row_number().over(order), F.count("*").over(node)
        # Nodes of odd size give the spare block to either side by turns.
        left = rank <= F.floor((size + F.col("shard") % 2) / 2)
        blocks = blocks.withColumn("shard", F.col("shard") * 2 + F.when(left, 0).otherwise(1))
    return blocks


def mix_sources(docs: DataFrame, shards: int = 16, seed: int = 11, weights=WEIGHTS,
                most: int = MOST_REPEATS) -> DataFrame:
    """Every document with the output shards that get a copy of it.

    Returns (row, size, source_size, target, shards): ``row`` holds all columns
    of ``docs``, ``shards`` one entry per copy, none if the mix leaves the
    document out, ``most`` at the most. Documents without words have no copies.
    Rows that agree in doc_id and text are taken or left together. Each source
    ends within half a document of its target. The number of blocks of a source
    is the square root of its number of documents, so neither the list of blocks
    nor a block outgrows a task.
    """
    text = F.coalesce("text", F.lit(""))
    # A uniform number from the document alone; the upper part picks the block.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11) / float(2 ** 53)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"),
                       word_count(F.col("text")).alias("size"), draw.alias("draw"))
    small = stored(rows.select("source", "size", "draw"), "mix-sizes")
    targets = source_targets(small.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("docs")), weights, most)
    targets = stored(targets.withColumn("blocks", F.ceil(F.sqrt("docs")).cast("long")),
                     "mix-targets")
    in_block = F.floor(F.col("draw") * F.col("blocks")).cast("long").alias("block")

    def with_target(table: DataFrame) -> DataFrame:
        return table.join(
            targets, table["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    small = with_target(small).select("source", "size", "draw", "source_size", "target", in_block)
    whole = F.floor(F.col("target") / F.col("source_size"))
    blocks = (small.filter("source_size > 0").groupBy("source", "block", "source_size", "target")
              .agg(F.sum("size").alias("words")).withColumn("whole", whole.cast("int"))
              .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    drawn = Window.partitionBy("source").orderBy(
        F.xxhash64(F.lit(seed + 1), "source", "block"), "block")
    blocks = blocks.withColumn("left", F.col("rest") - F.sum("words").over(
        drawn.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("words"))
    blocks = stored(blocks.select("source", "block", "whole", "left", "words"), "mix-blocks")

    # One block per source is drawn in part: its documents as long as they fit into
    # what is left of the quota, and the one more that best fills the gap.
    partly = blocks.filter("left > 0 and left < words").withColumnsRenamed(
        {"source": "s", "block": "b"}).select("s", "b", "left")
    inside = Window.partitionBy("source", "block").orderBy("draw")
    partial = (small.join(partly, small["source"].eqNullSafe(partly["s"])
                          & (small["block"] == partly["b"]))
               .withColumn("sum", F.sum("size").over(inside)))
    fits = F.col("sum") <= F.col("left")
    whole_block = Window.partitionBy("source", "block")
    gap = F.col("left") - F.coalesce(F.max(F.when(fits, F.col("sum"))).over(whole_block), F.lit(0))
    cut = (partial.withColumn("off", F.abs(gap - F.col("size"))).withColumn("gap", gap)
           .groupBy("s", "b").agg(
               F.max(F.when(fits, F.col("draw"))).alias("up_to"),
               F.min(F.when(~fits & (F.col("off") < F.col("gap")),
                            F.struct("off", "draw")))["draw"].alias("also")))
    blocks = (blocks.join(cut, blocks["source"].eqNullSafe(cut["s"]) & (blocks["block"] == cut["b"]),
                          "left")
              .withColumn("up_to", F.when(F.col("left") >= F.col("words"), 1.0)
                          .otherwise(F.coalesce("up_to", F.lit(-1.0))))
              .withColumn("also", F.coalesce("also", F.lit(-1.0))))
    passes = F.sequence(F.lit(0), F.col("whole"))
    copies = blocks.select("source", "block", "whole", "up_to", "also",
                           F.explode(passes).alias("pass"))
    copies = copies.filter((F.col("pass") < F.col("whole"))
                           | (F.greatest("up_to", "also") >= 0))
    plan = split_among_shards(copies, shards, seed + 2).groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.struct(
            F.when(F.col("pass") < F.col("whole"), 1.0).otherwise(F.col("up_to")).alias("up_to"),
            "also", "shard"))).alias("copies"))
    plan = stored(plan, "mix-plan").withColumnsRenamed({"source": "s", "block": "b"})

    rows = with_target(rows).select("row", "source", "size", "draw", "source_size", "target",
                                    in_block)
    taken = F.transform(F.filter("copies", lambda c: (
        c["up_to"] >= F.col("draw")) | (c["also"] == F.col("draw"))),
                        lambda c: c["shard"])
    return (rows.join(plan, rows["source"].eqNullSafe(plan["s"]) & (rows["block"] == plan["b"]),
                      "left")
            .select("row", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce(taken, F.array().cast("array<int>")))
                    .otherwise(F.array().cast("array<int>")).alias("shards")))


def mixed_documents(docs: DataFrame, shards: int = 16, seed: int = 11) -> DataFrame:
    """The mixed corpus itself: a row per copy, shuffled within its output shard.

    Has the columns of ``docs``. Shards follow each other as partitions.
    """
    mixed = mix_sources(docs, shards, seed).select("row", F.posexplode("shards").alias("n", "to"))
    place = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("n"))
    return (mixed.withColumn("place", place).repartitionByRange("to", "place")
            .sortWithinPartitions("to", "place").select("row.*"))


def mixing_table(docs: DataFrame, shards: int = 16, seed: int = 11) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken."""
    copies = F.size("shards")
    return mix_sources(docs.select("doc_id", "source", "text"), shards, seed).select(
        "row.doc_id", "size", "source_size", "target",
        (copies * F.col("size")).cast("long").alias("taken"), copies.alias("copies"))
