"""Registry of named queries. A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = (
    "plans.queries",
    "ingest.queries",
    "features.queries",
    "quality.queries",
    "drops.queries",
    "feed.queries",
    "teams.queries",
    "ratings.queries",
    "models.queries",
    "streaming.queries",
    "ingest.steps",
    "features.steps",
    "quality.steps",
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (import_module(f"longstop.{module}") for module in _MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
