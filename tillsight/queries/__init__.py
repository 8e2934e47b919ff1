"""Predefined queries over a directory of Parquet tables, using the default settings.

Each query takes a SparkSession and the data directory. Each query module has a companion ``_sql``
module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from __future__ import annotations

from tillsight.queries import (
    catalogue,
    customers,
    estimates,
    feed,
    scores,
    shops,
    trading,
    upkeep,
    weekly,
)
from tillsight.queries.tables import Query

_QUERY_MODULES = (
    feed,
    shops,
    trading,
    catalogue,
    customers,
    scores,
    weekly,
    upkeep,
    estimates,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if getattr(function, "is_query", False)
    }
