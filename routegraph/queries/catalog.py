"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, util

from pyspark.sql import DataFrame, SparkSession

from routegraph.queries import (
    cleaning,
    feeds,
    files,
    journeys,
    network,
    operations,
    predictions,
    quality,
    structure,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            files,
            cleaning,
            quality,
            network,
            journeys,
            structure,
            predictions,
            feeds,
            operations,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, looked up by uppercase name in its ``_sql`` module, or ``None``."""
    sql_module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), query.__name__.upper(), None)
        if util.find_spec(sql_module_name)
        else None
    )
