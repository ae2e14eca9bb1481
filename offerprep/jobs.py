"""Job registry. A job is a public function that takes (spark, data_dir) and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "audits",
    "pricing",
    "history",
    "upkeep",
    "streaming",
    "products",
    "summaries",
    "learning",
    "steps",
)


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"offerprep.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                )
                if is_public_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = member
    return jobs
