"""Job entry points. Each job takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that also accept ``out_dir`` write their result and its reports there. If it is omitted, they use
a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Jobs are the public functions defined in this package's subpackages."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        if module_info.name.rpartition(".")[0] != __name__:
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = member
    return jobs
