"""Registry of the reports and jobs available to the CLI, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from procurelens import jobs, plans, streaming

Query = Callable[..., DataFrame]


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    """Find the public functions in `plans`, `jobs` and `streaming` whose required parameters are `(spark, data_dir)`."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, jobs, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def accepts_parameter(query: Query, parameter: str) -> bool:
    return parameter in inspect.signature(query).parameters


def writes_output(query: Query) -> bool:
    """Return whether the query is a job with its own output directory, rather than a read-only report."""
    return accepts_parameter(query, "output_dir")


def summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]
