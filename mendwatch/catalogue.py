"""Discover built-in queries: public functions whose only required parameters are `spark` and `data_dir`."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = ("plans", "jobs", "streaming", "audits", "analytics", "models")

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    queries: dict[str, Query] = {}
    for package in (import_module(f"mendwatch.{name}") for name in QUERY_PACKAGES):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(inspect.getmembers(import_module(module.name), _is_query))
    return queries
