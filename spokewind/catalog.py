"""Discovery of the library's jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "stations",
    "weather",
    "plans",
    "study",
    "geography",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``JOB_PACKAGES`` that have a job signature, keyed by name."""
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"spokewind.{name}")
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(info.name)
            functions = filter(inspect.isfunction, vars(module).values())
            jobs |= {
                f.__name__: f
                for f in functions
                if f.__module__ == info.name and _is_job(f)
            }
    return jobs


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring as plain text."""
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
