"""Shared inputs for the named queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fundmood.operators.funding import funding_by_sector_country
from fundmood.operators.sentiment import classify_titles
from fundmood.sources.responses import decode_responses
from fundmood.sources.tables import read_table, stream_table, repartition_small_scan

# Fixed job timestamp so that named query results are reproducible across runs.
JOB_TIME = datetime(2024, 5, 1, tzinfo=timezone.utc)

# Sector filter for the named queries that demonstrate a non-default selection.
EXAMPLE_SELECTION = ("Technology", "Healthcare", "CleanTech")


class Inputs:
    """Lazy accessors for the standard tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    @property
    def funding(self) -> DataFrame:
        return self.table("startup_funding")

    @property
    def lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")

    @property
    def crosswalk(self) -> DataFrame:
        return self.table("sector_crosswalk")

    @property
    def ratings(self) -> DataFrame:
        return self.table("headline_ratings")

    @property
    def macro(self) -> DataFrame:
        return self.table("macro_indicators")

    @property
    def headlines(self) -> DataFrame:
        return self.table("headlines")

    @property
    def texts(self) -> DataFrame:
        """Headlines, repartitioned if needed for heavy text processing before the first shuffle."""
        return repartition_small_scan(self.headlines)

    @property
    def headline_stream(self) -> DataFrame:
        stream = stream_table(self._spark, self._data_dir, "headlines")
        return repartition_small_scan(stream, like=self.headlines)

    @property
    def scored(self) -> DataFrame:
        """All headlines with their sentiment score, sentiment label and market sector."""
        return classify_titles(self.texts, self.lexicon)

    @property
    def fetches(self) -> DataFrame:
        """The decoded news responses, one per fetch."""
        return decode_responses(self.table("news_responses"))

    @property
    def by_sector_country(self) -> DataFrame:
        return funding_by_sector_country(self.funding)
