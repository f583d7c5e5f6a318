"""Dropping most rows without a partner before a join has to move them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in the filter. It is broadcast, and this bounds its size whatever the tables hold.
FILTER_WORDS = 2 ** 18


def likely_partners(rows: DataFrame, keys: DataFrame, names: list[str]) -> DataFrame:
    """The rows whose ``names`` may occur in ``keys``: all that do, and few others.

    Each key sets one bit, chosen by its hash, in a filter of fixed size. Where keys
    outnumber the bits more rows pass; none is ever lost.
    """
    place = F.xxhash64(*names)
    word, bit = F.pmod(place, F.lit(FILTER_WORDS)), F.expr(
        f"shiftleft(1L, cast(pmod(shiftright(xxhash64({', '.join(names)}), 40), 64) as int))")
    bits = keys.select(word.alias("filter_word"), bit.alias("bit")).groupBy("filter_word").agg(
        F.bit_or("bit").alias("filter_bits"))
    return rows.withColumn("filter_word", word).join(F.broadcast(bits), "filter_word").filter(
        F.col("filter_bits").bitwiseAND(bit) != 0).select(*rows.columns)
