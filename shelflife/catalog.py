"""Registry of reports and simulations that need only a Spark session and a data folder."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelflife import reports, streaming
from shelflife.plans import rehearsals

Query = Callable[..., DataFrame]


def _collect_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _import_submodules(package: ModuleType) -> list[ModuleType]:
    submodules = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return [importlib.import_module(module.name) for module in submodules]


REPORTS = _collect_queries(*_import_submodules(reports))
SIMULATIONS = _collect_queries(rehearsals, *_import_submodules(streaming))
