"""Registry of all jobs by name, used by the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

from trackmill.plans import (
    activity,
    flow,
    forecasts,
    graphs,
    loads,
    operations,
    publish,
    quality,
    scans,
    search,
    sprints,
    streams,
    syncs,
)

_MODULES = (
    scans,
    loads,
    operations,
    syncs,
    streams,
    publish,
    search,
    quality,
    sprints,
    flow,
    activity,
    graphs,
    forecasts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if list(signature(function).parameters)[:2] == ["spark", "data_dir"]
}
