"""Named queries over a folder that stores each table as ``<name>.parquet``.

Each public function in these modules takes a SparkSession and that folder and returns a DataFrame.
Queries that wrap a job run it in full and write its outputs to scratch space. ``sql`` contains
DuckDB equivalents of some queries, which the tests use as reference implementations.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedwarden.plans import contracts, decisions, drift, feed, history, streams


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (feed, drift, contracts, decisions, history, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }
