"""Job registry. A job is a public function that takes ``spark`` and ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from riskframe.plans import (
    backtests,
    calibration,
    exploration,
    features,
    ingestion,
    performance,
    preparation,
    scoring,
    stability,
    suite,
    training,
    vintages,
)
from riskframe.streaming import deliveries, monitors

JobFunction = Callable[..., DataFrame]

MODULES = (
    ingestion,
    exploration,
    features,
    preparation,
    training,
    scoring,
    performance,
    calibration,
    stability,
    vintages,
    backtests,
    suite,
    deliveries,
    monitors,
)


def get_module_jobs(module: ModuleType) -> dict[str, JobFunction]:
    """Return the jobs defined in a module, keyed by name, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in MODULES for name, job in get_module_jobs(module).items()
}
