"""Registry of named queries: functions that take a data directory and return a DataFrame.

A query never modifies its data directory. If it wraps a job that writes tables, it runs the job
against a scratch store and returns the output.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES: dict[str, Query] = {}


def query(func: Query) -> Query:
    """Register ``func`` as a command-line query under its function name."""
    _QUERIES[func.__name__] = func
    return func


def get_all_queries() -> dict[str, Query]:
    """Import all batch and streaming job modules and return their queries, keyed by name."""
    for package in map(
        importlib.import_module, ["shelfrank.plans", "shelfrank.streaming"]
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_QUERIES)
