"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace import jobs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions whose first parameter is ``spark``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and parameters(member)[:1] == ["spark"]
            ):
                jobs_by_name[name] = member
    return jobs_by_name


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)
