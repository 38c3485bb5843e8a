"""Discovery of the predefined jobs, so the CLI can run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "ingestion",
    "layers",
    "runs",
    "maintenance",
    "timeline",
    "checks",
    "audits",
    "reports",
    "predictions",
    "streams",
)


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the package's public functions that require just ``(spark, folder)``, by name."""
    return {
        name: member
        for module_name in AREAS
        for name, member in vars(import_module(f"{__package__}.{module_name}")).items()
        if inspect.isfunction(member)
        and member.__module__ == f"{__package__}.{module_name}"
        and not name.startswith("_")
        and _required_parameters(member) == ["spark", "folder"]
    }
