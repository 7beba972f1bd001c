"""Named queries over an archive folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its tables to a new temporary folder under ``spark.checkpoint.dir``, kept for the
lifetime of the application. To persist them, run the job from :mod:`assayline.plans` against your own warehouse.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name not in ("context", "sql")
    )
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
