"""Helpers for reshaping columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping of output names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in r.items())) for r in rows
    ]
    return F.inline(F.array(*structs))
