"""Query lookup by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hoopcast.queries import (
    examples,
    forecasts,
    games,
    ingest,
    metrics,
    saved_models,
    streams,
    submissions,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    games,
    examples,
    training,
    metrics,
    saved_models,
    submissions,
    forecasts,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
