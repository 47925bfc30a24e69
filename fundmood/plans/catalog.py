"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundmood.plans import (
    estimates,
    funding,
    learned,
    market,
    news,
    sentiment,
    stored,
    streams,
)

TOPICS = (funding, news, sentiment, market, stored, streams, estimates, learned)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: query
        for module in TOPICS
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
