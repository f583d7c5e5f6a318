"""Reproducible shuffle of a table into equally long shards.

Rows are numbered in the order of their id. A keyed Feistel network permutes
the row numbers, so the place of a row in the shuffled data set follows from its
number alone: shard = place mod shards, slot = place div shards. Nothing has to
be sorted by a random key, and any row's place can be computed again later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import stored

ROUNDS = 6


def grid(n: int) -> tuple[int, int]:
    """Sides a, b of the smallest near-square grid with at least ``n`` cells."""
    a = max(1, int(n ** 0.5))
    while a * a < n:
        a += 1
    return a, max(1, -(-n // a))


def quotient(number: Column, by: int) -> Column:
    """Whole-number division, exact for every 64-bit number."""
    return F.call_function("div", number, F.lit(by).cast("long"))


def feistel(number: Column, n: int, seed: int) -> Column:
    """One pass of the network over the a * b cells of ``grid(n)``.

    Each round adds a keyed hash of one half to the other, modulo that half's
    side, which can be undone; so the pass is a permutation of the cells.
    """
    a, b = grid(n)

    def one_round(halves: Column, i: Column) -> Column:
        left, right = halves["l"], halves["r"]
        even = i % 2 == 0
        keyed = F.xxhash64(F.lit(seed), i, F.when(even, right).otherwise(left))
        return F.struct(
            F.when(even, (left + F.pmod(keyed, F.lit(a))) % a).otherwise(left).alias("l"),
            F.when(even, right).otherwise((right + F.pmod(keyed, F.lit(b))) % b).alias("r"))

    number = number.cast("long")
    start = F.struct(quotient(number, b).alias("l"), (number % b).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round,
                       lambda halves: halves["l"] * b + halves["r"])


def walk_length(spark, n: int, seed: int) -> int:
    """The most extra passes any number below ``n`` needs to land below ``n``.

    A walk that leaves the range only visits the spare cells from ``n`` up, of
    which there are fewer than the grid's side, so following those is enough.
    """
    a, b = grid(n)
    if a * b == n:
        return 0
    outside = spark.range(n, a * b)
    steps = 0
    while outside.limit(1).count():
        steps += 1
        outside = stored(outside.select(feistel(F.col("id"), n, seed).alias("id"))
                         .filter(F.col("id") >= n), "walk")
    return steps


def permuted(number: Column, n: int, seed: int, walk: int) -> Column:
    """The place of row ``number`` among ``n``: the network with cycle walking."""
    place = feistel(number, n, seed)
    if not walk:
        return place
    return F.aggregate(F.sequence(F.lit(1), F.lit(walk)), place,
                       lambda at, _: F.when(at < n, at).otherwise(feistel(at, n, seed)))


def shard_rows(df: DataFrame, order: list[str], shards: int = 16, seed: int = 7,
               shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """Add the shard and the slot of every row.

    ``order`` names the columns that fix the row numbers; rows equal in all of
    them are interchangeable. Shards differ by one row at most, and slots run
    from 0 without gaps. Existing columns called ``shard_column`` or
    ``slot_column``, in any case of letters, are replaced. Nulls sort first, as any other value would.
    An empty table stays empty.

    The sort is a range partitioning, so no task sees more than its range; the
    sorted rows are stored, then only the row counts of the ranges are needed to
    number them.
    """
    spark = df.sparkSession
    replaced = {shard_column.lower(), slot_column.lower()}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in replaced]
    rows = df.select(F.struct(*kept).alias("row"), *[F.col(f"`{c}`").alias(f"o{i}")
                                                     for i, c in enumerate(order)])
    keys = [f"o{i}" for i in range(len(order))]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (rows.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
            .select("row", F.monotonically_increasing_id().alias("at")))
    rows = stored(rows, "numbered")
    # The upper bits of the id are the range, the lower 33 the row within it.
    part = F.shiftright("at", 33)
    counts = {r["part"]: r["n"] for r in rows.groupBy(part.alias("part"))
              .agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    before, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        before.append(total)
        total += counts.get(p, 0)
    offsets = spark.createDataFrame([(p, x) for p, x in enumerate(before)],
                                    "part long, before long")
    number = F.col("before") + F.col("at").bitwiseAND(2 ** 33 - 1)
    place = permuted(number, max(n, 1), seed, walk_length(spark, n, seed) if n else 0)
    return (rows.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select("row", place.alias("place"))
            .select("row.*", (F.col("place") % shards).cast("int").alias(shard_column),
                    quotient(F.col("place"), shards).alias(slot_column)))


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """The shard table of a corpus: one row per document, without its text.

    size: UTF-8 bytes of the text plus one, a missing text counting as empty.
    text_crc32: checksum of the text. law: ``rows``, as shards hold equally many
    rows. grown_shard is null: with another shard count rows are dealt anew.
    """
    text = F.coalesce("text", F.lit(""))
    table = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(table, ["doc_id", "text_crc32", "size"], shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
