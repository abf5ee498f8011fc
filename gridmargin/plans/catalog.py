"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridmargin.plans import (
    assessments,
    grid,
    learning,
    methods,
    prices,
    streams,
    upkeep,
    zones,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (assessments, methods, upkeep, zones, grid, prices, learning, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
