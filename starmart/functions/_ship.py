"""Ship modules whose code runs inside tasks by value, so executors need not have the package."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
