"""Registry of the jobs exposed by the CLI.

A job is a function ``(spark, data_dir)`` that reads the input tables in ``data_dir`` and returns
its result as a DataFrame. Jobs that write outputs also take ``out_dir``; if it is omitted, they
write to a temporary directory that lasts for the lifetime of the Spark application.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("kerbstone.plans", "kerbstone.streaming", "kerbstone.learning")
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered jobs, keyed by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.iter_modules(package.__path__):
            if not module.name.endswith("_sql"):
                importlib.import_module(f"{package_name}.{module.name}")
    return dict(sorted(_job_registry.items()))
