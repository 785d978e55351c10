"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from driftlens.plans import (
    files,
    frames,
    lines,
    pictures,
    prediction,
    runs,
    streams,
    training,
)

QUERY_MODULES = (files, lines, pictures, frames, training, prediction, runs, streams)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
