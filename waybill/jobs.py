"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from waybill import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public `(spark, data_dir)` functions in `waybill.plans` by name, excluding the `inputs` module."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
