"""Registry of named queries. Each takes a SparkSession and a data path and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("ingest", "models", "plans", "quality", "analytics", "learning", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = (import_module(f"chartlake.{area}.queries") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
