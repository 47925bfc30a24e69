"""Refresh job that runs every three hours: ingest, score, then report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.jobs.enrich import run_enrich
from fundmood.jobs.ingest import run_ingest
from fundmood.jobs.rollups import materialize_rollups
from fundmood.operators.mood import sentiment_index
from fundmood.operators.reports import Rollups, funding_totals, combine_single_rows
from fundmood.sources.tables import read_sentiment


@dataclass(frozen=True)
class Lake:
    """Data lake paths for the landing zone, the scored table and the rollups."""

    landing_dir: str
    scored_dir: str
    rollups_dir: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return the standard directory layout under ``root``."""
        return cls(f"{root}/landing", f"{root}/news_sentiment", f"{root}/rollups")


def run_refresh(
    responses: DataFrame,
    funding: DataFrame,
    lexicon: DataFrame,
    lake: Lake,
    at: datetime | None = None,
) -> Rollups:
    """Ingest new fetches, then rebuild all downstream tables.

    Each step commits independently and is idempotent, so the whole refresh can be rerun after
    any failure.
    """
    run_ingest(responses, lake.landing_dir, at)
    return rebuild_rollups(funding, lexicon, lake, at)


def rebuild_rollups(
    funding: DataFrame, lexicon: DataFrame, lake: Lake, at: datetime | None = None
) -> Rollups:
    """Rescore all landed files and rebuild the rollups from the persisted scored table."""
    spark = funding.sparkSession
    run_enrich(spark, lake.landing_dir, lexicon, lake.scored_dir, at)
    return materialize_rollups(
        funding, read_sentiment(spark, lake.scored_dir), lake.rollups_dir
    )


def compare_refresh(before: Rollups, after: Rollups) -> DataFrame:
    """Return the key metrics before and after a refresh, one row per ``phase``."""

    def compute_metrics(phase: str, rollups: Rollups) -> DataFrame:
        sentiment_metrics = sentiment_index(rollups.sentiment).drop("tone")
        funding_metrics = funding_totals(rollups.funding).select(
            "total_startups", "total_funding"
        )
        return combine_single_rows(sentiment_metrics, funding_metrics).select(
            F.lit(phase).alias("phase"), "*"
        )

    return compute_metrics("before", before).union(compute_metrics("after", after))
