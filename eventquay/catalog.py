"""Job discovery. A job takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from eventquay import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module discovery order."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if _is_job(job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
