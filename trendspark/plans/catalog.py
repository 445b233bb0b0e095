"""Registry of all ready-to-run queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trendspark.plans import (
    draws,
    maps,
    predictions,
    quality,
    releases,
    review,
    runs,
    trends,
    visits,
)

MODULES = (releases, runs, trends, visits, review, quality, draws, maps, predictions)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
