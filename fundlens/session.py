"""Session construction and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE for runtime re-planning and skew handling,
# a fixed UTC time zone so dates never shift, Arrow for the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Tasks run one NumPy kernel per core; threaded BLAS would oversubscribe.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
}


def build_session(app_name: str = "fundlens", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut long lineages by writing there; the setting is read from the
    session and never invented, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a "
                           "shared checkpoint folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_run_id() -> str:
    """A short unique id naming one run's output attempt."""
    return uuid.uuid4().hex[:12]


def materialize(df):
    """Cut ``df``'s lineage by writing it once under the shared checkpoint folder.

    Used before a table is read by several jobs (walk-forward folds, metric
    branches). The table is written as Parquet and read back, so it is
    computed exactly once and survives the loss of executors. Without a
    configured checkpoint folder the DataFrame is returned as is and
    recomputed by each reader.
    """
    spark = df.sparkSession
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        return df
    path = f"{root.rstrip('/')}/fundlens-tables/{fresh_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

