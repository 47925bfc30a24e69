"""Sessionize a headline stream into bursts of news coverage for each funded startup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmood.functions.measures import net_index
from fundmood.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    parse_iso_timestamp,
    utc_day,
)
from fundmood.operators.mentions import NameIndex, with_name_key
from fundmood.operators.mood import label_counts, summed_counts
from fundmood.operators.sentiment import classify_titles
from fundmood.sources.bucketed import Bucketed
from fundmood.sources.scratch import checkpoint
from fundmood.streaming.runner import Source, start

MIN_BURST_HEADLINES = 3


def stream_coverage_bursts(
    headlines: Source,
    lexicon: DataFrame,
    funding: DataFrame,
    output_dir: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain a table of each startup's bursts: runs of mentions with no gap over 24 hours.

    Session windows would require a watermark, whereas here arbitrarily late rows can extend or
    merge bursts. The table holds the current bursts of every size and doubles as the state. Each
    micro-batch reads and rewrites only the ``buckets`` of the startups it mentions.
    """
    name_index = NameIndex(with_name_key(funding).select("name_key").distinct())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Bucketed(batch_df.sparkSession, output_dir, "name_key", buckets)
        if batch_id <= table.batch_id:
            return
        spans = checkpoint(daily_spans(batch_df, lexicon, name_index))
        affected_buckets = table.touched_by(spans)
        if table.exists():
            spans = spans.unionByName(table.read("bursts", affected_buckets))
        table.replace(
            affected_buckets,
            {"bursts": table.with_bucket(_merge_spans(spans))},
            batch_id,
        )

    return start(headlines, process_batch, output_dir, every)


def read_bursts(
    spark: SparkSession, output_dir: str, min_headlines: int = MIN_BURST_HEADLINES
) -> DataFrame:
    """Read bursts with at least ``min_headlines`` headlines, including those still open."""
    all_bursts = Bucketed(spark, output_dir, "name_key").read("bursts")
    bursts = all_bursts.filter(F.col("headline_count") >= min_headlines)
    return bursts.select(
        "name_key", "first_time", "last_time", "headline_count", net_index()
    )


def daily_spans(
    headlines: DataFrame, lexicon: DataFrame, name_index: NameIndex
) -> DataFrame:
    """Pre-aggregate mentions into one time span per startup and UTC day.

    This is safe because no gap within a day can split a burst. Downstream steps see one row per
    startup per day, however often it is mentioned.
    """
    published_at = parse_iso_timestamp("published_at")
    daily_titles = (
        headlines.select(
            "title", published_at.alias("first_time"), published_at.alias("last_time")
        )
        .dropna(subset=["title", "first_time"])
        .groupBy("title", utc_day("first_time").alias("day"))
        .agg(*_time_range_aggregates(), F.count("*").alias("count"))
    )
    labelled = classify_titles(daily_titles, lexicon).drop("sentiment_score", "sector")
    return name_index.summarize(
        labelled, *_time_range_aggregates(), *label_counts("count"), per=["day"]
    ).drop("day")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each startup's spans up to 24 hours apart. A startup has at most two spans per day."""
    startup_window = Window.partitionBy("name_key").orderBy("first_time")
    prev_end = F.max("last_time").over(
        startup_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_time") - F.unix_micros(prev_end)
    return (
        spans.withColumn("opens", gap_micros > DAY_SECONDS * MICROS_PER_SECOND)
        .withColumn("burst", F.count_if("opens").over(startup_window))
        .groupBy("name_key", "burst")
        .agg(*_time_range_aggregates(), *summed_counts())
        .drop("burst")
    )


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
