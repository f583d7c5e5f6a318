"""Writers for job outputs.

Outputs go under a folder the caller names (argument) or the session names
(``spark.fundlens.output.dir``). Each write lands in a fresh ``run=<id>``
sub-folder with ``errorifexists`` semantics, so a job never deletes or
overwrites anything it did not create in the same run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fundlens.session import fresh_run_id

log = logging.getLogger(__name__)

OUTPUT_DIR_CONF = "spark.fundlens.output.dir"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str | None:
    return output_dir or spark.conf.get(OUTPUT_DIR_CONF, None)


def write_table(df: DataFrame, output_dir: str | None, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, run_id: str | None = None) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>/run=<id>`` and return the written table.

    With no output folder the DataFrame is returned unwritten. CSV output
    writes a header and ``NA`` for nulls, the convention of the source files.
    """
    spark = df.sparkSession
    root = resolve_output_dir(spark, output_dir)
    if not root:
        log.info("no output folder configured; %s is returned without writing", name)
        return df
    path = f"{root.rstrip('/')}/{name}/run={run_id or fresh_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "NA").csv(path)
        return spark.read.schema(df.schema).option("header", True).option(
            "nullValue", "NA").csv(path)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def completed_runs(spark: SparkSession, folder: str) -> list[str]:
    """``run=<id>`` sub-folders of ``folder`` whose write committed (``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/run=*/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern)
    if statuses is None:
        return []
    return sorted(str(s.getPath().getParent().toString()) for s in statuses)
