"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lanewatch.queries import (
    alerting,
    broker_health,
    exported,
    hubs,
    ingest,
    lanes,
    outliers,
    predictions,
    shipments,
    streams,
    tracking,
    upkeep,
    volumes,
)

_MODULES = (
    hubs,
    outliers,
    alerting,
    volumes,
    shipments,
    lanes,
    tracking,
    predictions,
    ingest,
    exported,
    broker_health,
    upkeep,
    streams,
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module`, keyed by name. Imported functions are excluded."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in get_public_functions(module).items()
    }
