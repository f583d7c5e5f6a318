"""fundlens: fund panel analytics on Apache Spark.

The package turns raw mutual-fund tables (monthly returns and assets, yearly
attribute reports, factor returns, a benchmark price series, fee schedules and
model forecasts) into a forecasting panel, portfolio backtests, forecast
comparisons and model explanations. Every step is a DataFrame job:

* ``fundlens.sources``   explicit-schema readers, cleaning and writers
* ``fundlens.functions`` Column-expression helpers (parsing, distributions, solves)
* ``fundlens.operators`` DataFrame -> DataFrame building blocks
* ``fundlens.plans``     end-to-end jobs taking ``(spark, source_dir)``
* ``fundlens.streaming`` incremental ingestion of newly arriving raw files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
