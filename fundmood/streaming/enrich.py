"""Streaming sentiment scoring of landed headline files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundmood.operators.sentiment import enrich_headlines
from fundmood.sources.landing import watch_headlines
from fundmood.sources.published import append_batch_idempotent
from fundmood.streaming.runner import start


def stream_enrich(
    spark: SparkSession,
    landing_dir: str,
    lexicon: DataFrame,
    scored_dir: str,
    every: str | None = None,
    at: datetime | None = None,
    keep: Sequence[str] = (),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Score each landed file once and append its rows to the Parquet table at ``scored_dir``.

    Each micro-batch is written as one partition, so replays are idempotent. Rows are timestamped
    with ``at``, defaulting to the processing time. ``keep`` lists landed columns to pass through.
    """

    def score_batch(headlines: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(
            enrich_headlines(headlines, lexicon, at, keep), scored_dir, batch_id
        )

    headline_feed = watch_headlines(
        spark, landing_dir, [*keep, "title"], files_per_batch
    )
    return start(headline_feed, score_batch, scored_dir, every)
