"""Registry of the standard queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymark.plans import (
    checkins,
    estimates,
    grades,
    headlines,
    loads,
    merges,
    models,
    reports,
    shingles,
    streams,
    token_sets,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    loads,
    merges,
    checkins,
    headlines,
    shingles,
    token_sets,
    grades,
    streams,
    estimates,
    models,
)


def standard_queries() -> dict[str, Query]:
    """Return the plan modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }
