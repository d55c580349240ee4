"""Discover the built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "reports",
    "ledger",
    "loads",
    "quality",
    "lookups",
    "documents",
    "histories",
    "changes",
    "sales",
    "streams",
    "customers",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
