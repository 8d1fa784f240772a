"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from corated.queries import (
    models,
    neighbourhood,
    preparation,
    scorers,
    similarity,
    streams,
)

QUERY_MODULES = (preparation, similarity, neighbourhood, models, scorers, streams)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if the query has no unique correct result."""
    return getattr(
        import_module(f"{get_all_queries()[name].__module__}_sql"), name.upper(), None
    )
