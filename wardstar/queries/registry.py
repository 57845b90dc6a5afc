"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardstar.queries import (
    analytics,
    dimensions,
    quality,
    readmissions,
    reports,
    scripts,
    streams,
)

MODULES = (dimensions, readmissions, reports, quality, scripts, streams, analytics)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
