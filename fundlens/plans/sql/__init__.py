"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes a job's result from the raw tables,
registered as views under their table names. Tests run the SQL in DuckDB
and compare it with the Spark job; the SQL is a specification, not the
execution path.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
