"""Incremental ingestion of monthly fund files with Structured Streaming.

New raw monthly files dropped into a landing folder are parsed with the same
cleaning as the batch ingest and appended to the cleaned table; rows whose
date does not parse go to a quarantine table. ``trigger(availableNow=True)``
processes whatever has arrived and stops, so the job can run on a schedule;
the checkpoint location records which files were already taken, and a
restarted run resumes from there.

Exact copies inside one arrival are dropped here; copies across arrivals
are dropped when the cleaned table is read, as every job reads distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.sources.clean import clean_fund_returns
from fundlens.sources.raw import RAW_SCHEMAS


def ingest_monthly_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                          checkpoint_location: str):
    """Start an available-now stream from ``landing_dir``; returns the query handle."""
    raw = spark.readStream.schema(RAW_SCHEMAS["fund_returns"]).parquet(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_fund_returns(batch)
        cleaned.rows.write.mode("append").parquet(f"{output_dir.rstrip('/')}/fund_returns")
        cleaned.quarantine.write.mode("append").parquet(
            f"{output_dir.rstrip('/')}/fund_returns_quarantine")

    return (raw.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True).start())
