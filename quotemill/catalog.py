"""The library's queries by name. Each takes a session and a data folder, and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

Queries = dict[str, Callable[..., DataFrame]]

QUERY_PACKAGES = (
    "plans.payloads",
    "plans.bars",
    "plans.history",
    "plans.market",
    "plans.watchlists",
    "plans.models",
    "jobs",
    "streaming",
)


def get_module_queries(module: ModuleType) -> Queries:
    """The public functions that a module defines."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> Queries:
    """The queries of every subject's ``queries`` module."""
    modules = (
        importlib.import_module(f"quotemill.{subject}.queries")
        for subject in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
