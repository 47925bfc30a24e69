"""Sentiment metrics computed incrementally from a stream of headlines.

Each micro-batch is scored as a static DataFrame, so the lexicon can be any size. The state consists
of running totals per label, sector or window, stored by batch ID so that replays are idempotent.
It stays small without a watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmood.functions.measures import avg_score, index_label, isi_score
from fundmood.functions.times import parse_iso_timestamp
from fundmood.operators.divergence import funding_vs_sentiment, market_divergence
from fundmood.operators.funding import funding_by_sector_country, sector_rollup
from fundmood.operators.mood import COUNT_COLUMNS, aggregate_sentiment
from fundmood.operators.sentiment import classify_titles
from fundmood.sources.published import VersionedTable, update_running_totals
from fundmood.sources.scratch import checkpoint
from fundmood.streaming.runner import REFRESH_INTERVAL, Source, start

WINDOW_LENGTH = "24 hours"


def stream_sentiment_index(
    headlines: Source,
    lexicon_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish the count and mean score per label, with the overall headline count and index."""

    def compute_metrics(label_totals_df: DataFrame) -> DataFrame:
        index = isi_score()
        return (
            label_totals_df.withColumns(
                {"label_count": F.col("headline_count"), "avg_score": avg_score()}
            )
            .withColumns(
                {name: F.sum(name).over(Window.partitionBy()) for name in COUNT_COLUMNS}
            )
            .select(
                "sentiment_label",
                F.col("label_count").alias("headline_count"),
                "avg_score",
                F.col("headline_count").alias("total_headlines"),
                index,
                index_label(index),
            )
        )

    return _stream_running_metrics(
        headlines,
        lexicon_df,
        ["sentiment_label"],
        compute_metrics,
        output_dir,
        trigger_interval,
    )


def stream_market_divergence(
    headlines: Source,
    lexicon_df: DataFrame,
    funding_df: DataFrame,
    crosswalk_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish a comparison of sector rankings by news sentiment and by historical funding."""
    sector_funding_df = checkpoint(sector_rollup(funding_by_sector_country(funding_df)))

    def compute_metrics(sector_sentiment_df: DataFrame) -> DataFrame:
        return market_divergence(
            funding_vs_sentiment(sector_funding_df, sector_sentiment_df, crosswalk_df)
        )

    return _stream_running_metrics(
        headlines, lexicon_df, ["sector"], compute_metrics, output_dir, trigger_interval
    )


def stream_sector_windows(
    headlines: Source,
    lexicon_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish each sector's index over 24-hour publication-time windows with a 3-hour slide."""
    group_keys = ["window_start", "sector"]

    def add_window_start(scored_df: DataFrame) -> DataFrame:
        window = F.window(
            parse_iso_timestamp("published_at"), WINDOW_LENGTH, REFRESH_INTERVAL
        )
        return scored_df.withColumn("window_start", window["start"])

    def compute_metrics(window_totals_df: DataFrame) -> DataFrame:
        return window_totals_df.select(*group_keys, *COUNT_COLUMNS, isi_score())

    return _stream_running_metrics(
        headlines,
        lexicon_df,
        group_keys,
        compute_metrics,
        output_dir,
        trigger_interval,
        add_window_start,
    )


def _stream_running_metrics(
    headlines: Source,
    lexicon_df: DataFrame,
    group_keys: Sequence[str],
    compute_metrics: Callable[[DataFrame], DataFrame],
    output_dir: str,
    trigger_interval: str | None,
    add_group_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Update the running totals after each micro-batch and publish the metrics derived from them."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = aggregate_sentiment(
            add_group_keys(classify_titles(batch_df, lexicon_df)), *group_keys
        )
        totals_df = update_running_totals(
            batch_totals_df, group_keys, f"{output_dir}/_tallies", batch_id
        )
        VersionedTable(batch_df.sparkSession, output_dir).replace(
            compute_metrics(totals_df)
        )

    return start(headlines, process_batch, output_dir, trigger_interval)
