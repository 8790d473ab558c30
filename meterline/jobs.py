"""Job discovery. A job is a public function whose first parameters are `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterline import models, plans, streaming

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all batch, streaming and model jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, function in members:
                leading_params = list(inspect.signature(function).parameters)[:2]
                if function.__module__ == module_info.name and leading_params == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs
