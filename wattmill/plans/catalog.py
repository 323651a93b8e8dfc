"""Named query discovery for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattmill.plans import (
    analytics,
    arrivals,
    dashboard,
    database,
    fetching,
    files,
    ingestion,
    learning,
    loads,
    marts,
    runs,
    streams,
)

TOPICS = (
    fetching,
    files,
    ingestion,
    loads,
    marts,
    dashboard,
    runs,
    arrivals,
    analytics,
    learning,
    streams,
    database,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
