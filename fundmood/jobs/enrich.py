"""Jobs that keep the scored table up to date."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundmood.operators.lexicon import apply_lexicon_updates, rescore, score_changes
from fundmood.operators.sentiment import enrich_headlines
from fundmood.sources.landing import read_headlines
from fundmood.sources.published import VersionedTable, read_batches
from fundmood.sources.scratch import cached, checkpoint
from fundmood.sources.tables import (
    read_sentiment,
    repartition_small_scan,
    write_sentiment,
)
from fundmood.streaming.enrich import stream_enrich

log = logging.getLogger(__name__)


def run_enrich(
    spark: SparkSession,
    landing_dir: str,
    lexicon: DataFrame,
    scored_dir: str,
    at: datetime | None = None,
) -> int:
    """Score all landed headlines, overwrite the scored table, and return the row count.

    A corrupt file fails the run and leaves the existing table unchanged.
    """
    titles = repartition_small_scan(read_headlines(spark, landing_dir, ["title"]))
    observation = Observation()
    scored = enrich_headlines(titles, lexicon, at).observe(
        observation, F.count("*").alias("rows")
    )
    write_sentiment(scored, scored_dir)
    processed_count = observation.get["rows"]
    log.info("scored %d headlines into %s", processed_count, scored_dir)
    return processed_count


def run_incremental_enrich(
    spark: SparkSession,
    landing_dir: str,
    lexicon: DataFrame,
    scored_dir: str,
    at: datetime | None = None,
) -> DataFrame:
    """Score only unprocessed files and return the full scored table.

    Runs the scoring stream until all available input is processed. Its checkpoint tracks
    processed files, and each micro-batch is appended exactly once.
    """
    query = stream_enrich(
        spark, landing_dir, lexicon, scored_dir, at=at, keep=["fetch_id", "pos"]
    )
    query.awaitTermination()
    return read_batches(spark, scored_dir)


def run_lexicon_update(
    lexicon: DataFrame, updates: DataFrame, lexicon_dir: str, scored_dir: str
) -> DataFrame:
    """Publish the updated lexicon, rescore the scored table, and return the changed titles."""
    spark = lexicon.sparkSession
    updated_lexicon = VersionedTable(spark, lexicon_dir).replace(
        apply_lexicon_updates(lexicon, updates)
    )
    with cached(
        rescore(read_sentiment(spark, scored_dir), updated_lexicon)
    ) as rescored:
        changes = checkpoint(score_changes(rescored))
        write_sentiment(rescored, scored_dir)
    return changes
