"""Catalog of built-in queries, keyed by name.

A query takes a session and an input table directory, and returns a DataFrame. Queries that also
write files or tables take a third argument, ``output``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from isotherm import plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the batch and streaming ``queries`` modules."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
        if module_info.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
