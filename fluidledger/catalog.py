"""Registry of named queries. Each takes a session and a data folder, and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "preparation",
    "star",
    "plans",
    "dashboard",
    "reports",
    "monitor",
    "streaming",
    "curation",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"fluidledger.{package}.queries")
        for package in _PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
