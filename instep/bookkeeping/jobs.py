"""Job discovery for the bookkeeping package."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from instep import bookkeeping


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the package's functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    modules = pkgutil.walk_packages(bookkeeping.__path__, f"{bookkeeping.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def takes_output_dir(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job accepts ``out``, the output directory it resumes from."""
    return "out" in inspect.signature(job).parameters
