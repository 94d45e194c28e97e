"""Discovery of runnable queries and jobs."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from fleetlens import models, plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
