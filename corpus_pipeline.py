"""From raw documents to shuffled training shards, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; the result is
written as Parquet and read again as the next stage's documents. ``folder`` holds
the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.llm.decontamination import drop_contaminated
from fundlens.llm.mixing import mixed_documents
from fundlens.llm.near_duplicates import drop_near_duplicates
from fundlens.llm.queries import table
from fundlens.llm.sharding import shard_rows
from fundlens.llm.storage import stored
from fundlens.llm.toxicity import drop_toxic


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target shares."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its shard and its slot in the shard."""
    return shard_rows(docs, ["doc_id", "source"])


STAGES = [
    ("toxicity", keep_civil),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
