"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tendertrace.plans import (
    audit,
    bidding,
    checks,
    concentration,
    estimates,
    inquiry,
    links,
    loading,
    maintenance,
    models,
    network,
    preparation,
    splits,
    streams,
)

_JOB_MODULES = (
    *(preparation, checks, loading, maintenance),
    *(audit, inquiry, links, splits, bidding, concentration, network),
    *(streams, estimates, models),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
