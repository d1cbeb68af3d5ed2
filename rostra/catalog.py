"""Discovery of the library's queries and jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "jobs", "streaming", "learning")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions whose only required parameters are ``(spark, source)``, by name."""
    queries = {}
    for package in PACKAGES:
        path = import_module(f"rostra.{package}").__path__
        for module_info in pkgutil.walk_packages(path, f"rostra.{package}."):
            for name, member in vars(import_module(module_info.name)).items():
                if inspect.isfunction(member) and member.__module__ == module_info.name:
                    parameters = inspect.signature(member).parameters.values()
                    if [p.name for p in parameters if p.default is p.empty] == [
                        "spark",
                        "source",
                    ]:
                        queries[name] = member
    return queries
