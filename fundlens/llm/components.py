"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); component is the smallest id.

    Alternates two steps until nothing changes: every id tells its larger
    neighbours, then its smaller ones, about the smallest id it knows. Both are a
    minimum per id joined back to the links, so an id with very many links is
    pre-aggregated and never gathered in one place.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                              F.col("low").alias("b")).distinct()
        larger = larger.filter("a != b")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        links = stored(smaller.select("a", F.col("low").alias("b")).union(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .filter("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every link now leads from an id to the smallest of its component.
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
