"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wristflow.plans import (
    annotation,
    evaluation,
    features,
    ingest,
    scoring,
    statistics,
    streams,
    training,
)

_QUERY_MODULES = (
    ingest,
    statistics,
    features,
    training,
    scoring,
    evaluation,
    annotation,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
