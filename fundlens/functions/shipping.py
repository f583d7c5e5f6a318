"""Make Python code used inside tasks travel with the task.

Modules whose functions run on executors (pandas UDFs, grouped-map
functions) are registered with cloudpickle to be serialised by value, so
executors need only NumPy and pandas, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
