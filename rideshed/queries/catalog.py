"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rideshed.queries import (
    centres,
    districts,
    learning,
    matrix_steps,
    meshblocks,
    network,
    report_steps,
    routing,
    study,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: func
    for module in (
        study,
        routing,
        network,
        meshblocks,
        districts,
        centres,
        learning,
        matrix_steps,
        report_steps,
    )
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(func).parameters) == ["spark", "data_folder"]
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
