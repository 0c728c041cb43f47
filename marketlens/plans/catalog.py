"""Look up the built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from marketlens.plans import auctions, files, futures, incremental, models, steps, ticks

Query = Callable[..., DataFrame]

_QUERY_MODULES = (ticks, futures, auctions, files, incremental, models, steps)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if its result is not exact."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
