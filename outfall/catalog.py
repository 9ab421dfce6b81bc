"""Job discovery: a job is any public function whose first parameters are ``(spark, source)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from outfall import models, plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by their defining module."""
    registry = {}
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and _is_job(function):
                    registry[name] = function
    return registry


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "source",
    ]
