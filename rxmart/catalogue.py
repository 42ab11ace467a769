"""Registry of the jobs that can be run on a Parquet extract, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "silver",
    "gold",
    "reports",
    "sources",
    "quality",
    "changes",
    "analytics",
    "models",
    "recipes",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``jobs`` module's public functions. Each takes a session and a data directory."""
    jobs = {}
    for package in PACKAGES:
        module = import_module(f"rxmart.{package}.jobs")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                jobs[name] = member
    return jobs
