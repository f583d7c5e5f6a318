"""Order-independent document fingerprints that can be updated in place.

A fingerprint is a wide vector, summed over the paragraphs of a text. Its first
lanes add up hashes of whole paragraphs modulo 2^32 and tell texts apart; the
others add up one hash bit per clause of the paragraph, modulo 2^14, and tell how
much two texts share. Since all lanes are sums, a paragraph is inserted by adding
its vector and deleted by subtracting it, in any order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAGRAPH = r"\n"
CLAUSE = r"[.,;:!?|\n]+\s*"
WHITE_SPACE = " \t\n\x0b\x0c\r"
HASHES, SHIFTS, STRIDE, FIELDS = 2, 15, 15, 4
ONES = sum(1 << STRIDE * k for k in range(FIELDS))
# Each field holds a count modulo 2^14; the bit above it takes the carry.
HALF = 1 << STRIDE - 1
FIELD_MASK = sum(HALF - 1 << STRIDE * k for k in range(FIELDS))
IDENTITY = 4
M32 = (1 << 32) - 1


def fingerprint(text: Column) -> Column:
    """Struct (identity: 4 sums, n: clauses, lanes: packed counts) of a text.

    A missing text counts as empty. Equal texts have equal fingerprints.
    """
    text = F.coalesce(text, F.lit(""))

    def half_of(field: str, shift: int, hashes: Column) -> Column:
        return F.shiftrightunsigned(hashes[field], shift).bitwiseAND(F.lit(M32))

    def total(hashes: Column, part, mask: int) -> Column:
        return F.aggregate(hashes, F.expr("0L"),
                           lambda s, h: (s + part(h)).bitwiseAND(F.lit(mask)))

    paragraphs = F.transform(F.split(text, PARAGRAPH), lambda p: F.struct(
        F.xxhash64(p).alias("a"), F.xxhash64(F.lit(1), p).alias("b")))
    identity = [total(paragraphs, partial(half_of, f, s), M32) for f in "ab" for s in (0, 32)]
    # Without the empty ones, clauses depend on their own paragraph alone.
    clauses = F.array_remove(F.split(F.ltrim(text, F.lit(WHITE_SPACE)), CLAUSE), "")

    def counts(seed: int) -> Column:
        # All shifts of one hash in a single pass over the clauses.
        zero = F.array_repeat(F.expr("0L"), SHIFTS)
        bits = F.sequence(F.lit(0), F.lit(SHIFTS - 1))
        hashes = F.transform(clauses, lambda c: F.xxhash64(F.lit(seed), c))
        return F.aggregate(hashes, zero, lambda s, h: F.zip_with(s, bits, lambda x, j: (
            x + F.call_function("shiftright", h, j).bitwiseAND(F.lit(ONES)))
            .bitwiseAND(F.lit(FIELD_MASK))))

    return F.struct(F.array(*identity).alias("identity"),
                    F.size(clauses).cast("long").alias("n"),
                    F.concat(*[counts(2 + k) for k in range(HASHES)]).alias("lanes"))


def balance(print_: Column) -> Column:
    """Per lane, clauses with the bit set minus clauses without it."""
    fields = F.flatten(F.transform(print_["lanes"], lambda x: F.array(*[
        F.shiftright(x, STRIDE * k).bitwiseAND(F.lit(HALF - 1)) for k in range(FIELDS)])))
    return F.transform(fields, lambda c: (
        F.pmod(2 * c - print_["n"] + HALF, F.lit(2 * HALF)) - HALF).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of clauses that two fingerprinted texts have in common.

    Between 0 and 1, and 1 for equal fingerprints. Twice the product of the two
    balances over the sum of their squares; its error is about 0.09.
    """
    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    both = F.struct(balance(a).alias("a"), balance(b).alias("b"))
    ratio = F.transform(F.array(both), lambda v: F.try_divide(
        2 * product(v["a"], v["b"]), product(v["a"], v["a"]) + product(v["b"], v["b"])))[0]
    return (F.when(a == b, 1.0)
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(ratio, F.lit(0.0))))))


def as_text(print_: Column) -> Column:
    """Hexadecimal form of a fingerprint."""
    return F.array_join(F.transform(F.concat(print_["identity"], F.array(print_["n"]),
                                             print_["lanes"]), lambda x: F.lower(F.hex(x))), ".")


def with_next(rows: DataFrame, values: list[str]) -> DataFrame:
    """Add ``next``: a struct of ``values`` of the row that follows by falling doc_id.

    The first row follows the last; rows of one doc_id are ordered by the hash in
    column ``tie``, and a missing doc_id comes last. Ranges of ids are windows of
    their own, and the first row of each range is copied to the end of the one
    before it, so the rows are shuffled once and no window holds the whole table.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce("doc_id", F.lit(-2 ** 63))
    bounds = rows.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)],
                                             20 * ranges)).first()[0] or []
    bounds = sorted(set(bounds))
    rows = rows.withColumn("at", at)
    if bounds:
        # Binary search for the number of bounds below the id.
        steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
        known = F.array(*[F.lit(b).cast("long") for b in bounds])
        rows = rows.withColumn("range", F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0), lambda i, s: F.when(
                (i + s <= len(bounds)) & (F.get(known, i + s - 1) < F.col("at")), i + s)
            .otherwise(i)))
    else:
        rows = rows.withColumn("range", F.lit(0))
    heads = [(r["range"], *r["head"]) for r in rows.groupBy("range").agg(
        F.max(F.struct("at", "tie")).alias("head")).orderBy(F.desc("range")).collect()]
    # The head of each range also closes the range before it, the top one the lowest.
    closing = [(h[1], h[2], heads[i - 1][0]) for i, h in enumerate(heads)]
    closing = spark.createDataFrame(closing, "head_at long, head_tie long, closes int")
    rows = rows.join(F.broadcast(closing), (F.col("at") == F.col("head_at"))
                     & (F.col("tie") == F.col("head_tie")), "left")
    rows = rows.withColumn("copy", F.explode(F.when(
        F.col("closes").isNull(), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))))).withColumn(
        "range", F.when(F.col("copy"), F.col("closes")).otherwise(F.col("range")))
    order = Window.partitionBy("range").orderBy("copy", F.desc("at"), F.desc("tie"))
    return (rows.withColumn("next", F.lead(F.struct(*values)).over(order)).filter(~F.col("copy"))
            .drop("copy", "range", "at", "head_at", "head_tie", "closes"))


def fingerprint_table(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, of edited copies, and how alike they are.

    The edited copy of a text has its last half replaced by the beginning of the
    next document. near_edited compares a document with its edited copy, near_next
    with the next document.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    rows = with_next(rows, ["text"]).withColumn("half", half).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), chars - F.col("half")),
        F.substring(F.col("next.text"), F.lit(1), F.col("half"))))
    rows = rows.select("doc_id", chars.cast("long").alias("n_chars"),
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       fingerprint(F.col("text")).alias("own"),
                       fingerprint(F.col("edited")).alias("changed"),
                       fingerprint(F.col("next.text")).alias("following"))
    return rows.select("doc_id", "n_chars", "edited_sha256",
                       as_text(F.col("own")).alias("fingerprint"),
                       as_text(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))
