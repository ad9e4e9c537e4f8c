"""Catalog of the jobs and queries that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from lotclock.plans.daily import score_daily
from lotclock.plans.training import (
    forest_train_and_score,
    gbt_backtest,
    gbt_train_and_score,
)
from lotclock.sources.ingest import ingest_active, ingest_daily, ingest_history

# Jobs that read delivered files and write their results to caller-supplied paths.
FILE_JOBS = (
    ingest_history,
    ingest_daily,
    ingest_active,
    gbt_backtest,
    gbt_train_and_score,
    forest_train_and_score,
    score_daily,
)
QUERY_PACKAGES = (
    "evaluation",
    "exports",
    "features",
    "market",
    "models",
    "plans",
    "quality",
    "scoring",
    "streaming",
)


def _iter_query_modules() -> Iterator[ModuleType]:
    for name in QUERY_PACKAGES:
        package = importlib.import_module(f"lotclock.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def discover_warehouse_queries() -> list[Callable]:
    """Return the public functions that take ``(spark, data_dir, ...)``, in package order."""
    queries = []
    for module in _iter_query_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries.append(function)
    return queries
