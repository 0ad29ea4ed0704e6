"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airledger.queries import (
    analysis,
    history,
    jobs,
    landing,
    models,
    quality,
    serving,
    streams,
    warehouse,
)

MODULES = (
    jobs,
    landing,
    warehouse,
    quality,
    serving,
    history,
    analysis,
    streams,
    models,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public query functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
