"""Discover reports, rehearsals and models by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("larder.reports", "larder.rehearsals", "larder.models")


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``_PACKAGES`` with positional parameters ``(spark, folder)``, keyed by name."""
    modules = [
        import_module(f"{package}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules(import_module(package).__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "folder"]
    }
