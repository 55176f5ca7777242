"""Discovery of named queries."""

import inspect

from roadpace.plans import (
    congestion,
    features,
    live,
    messaging,
    monitoring,
    points,
    preparation,
    quality,
    speed,
    traffic,
)
from roadpace.plans.dataset import Query

_QUERY_MODULES = (
    preparation,
    features,
    speed,
    congestion,
    messaging,
    live,
    points,
    quality,
    monitoring,
    traffic,
)


def discover_queries() -> dict[str, Query]:
    """Return all public `(spark, data_dir)` functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
