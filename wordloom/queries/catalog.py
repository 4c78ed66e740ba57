"""Registry of the predefined queries."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from wordloom.queries import (
    analogies,
    counting,
    gradients,
    matrix,
    models,
    similarity,
    streams,
    training,
    vocabulary,
)

_MODULES = (
    vocabulary,
    counting,
    matrix,
    models,
    gradients,
    training,
    analogies,
    similarity,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
