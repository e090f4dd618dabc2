"""Ready-made reports. Each takes a session and the location of the inputs, and returns a DataFrame.

Dates default to those in ``defaults``, so that a report is repeatable. Reports that store tables do so in
scratch space unless they are given an ``output``. Beside most modules, a ``*_sql`` module states the same
results in plain DuckDB SQL, without regard for scale; the tests hold the two against each other.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Every report in this package, by name."""
    found = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = function
    return found
