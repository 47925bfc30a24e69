"""Title-level deduplication, history and ranking.

Titles can be heavily skewed, so deduplication always uses ``groupBy`` rather than a window
function to benefit from map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.functions.text import is_usable_title, strip_text
from fundmood.functions.times import parse_iso_timestamp, publish_week
from fundmood.operators.lookup import Lookup
from fundmood.operators.ranks import top_per_group
from fundmood.operators.sentiment import classify_titles, score_sentiment

_HISTORY_COLUMNS = (
    "title",
    "first_seen",
    "last_seen",
    "fetch_count",
    "sentiment_score",
    "outcome",
)


def usable_titles(headlines: DataFrame) -> DataFrame:
    """Trim titles, then drop rows whose title is null, empty or marked as removed."""
    return headlines.withColumn("title", strip_text("title")).filter(
        is_usable_title("title")
    )


def dedupe_titles_global(headlines: DataFrame) -> DataFrame:
    """Keep the earliest ingested row per trimmed title across all fetches and add ``copy_count``."""
    ingested_ts = parse_iso_timestamp("ingested_at")
    retained_cols = ("fetch_id", "pos", "ingested_at", "source", "url")
    earliest = F.min(
        F.struct(
            ingested_ts.isNull().alias("undated"),
            ingested_ts.alias("instant"),
            *retained_cols,
        )
    )
    return (
        usable_titles(headlines)
        .groupBy("title")
        .agg(earliest.alias("first"), F.count("*").alias("copy_count"))
        .select("title", *(f"first.{name}" for name in retained_cols), "copy_count")
    )


def title_fetch_stats(headlines: DataFrame) -> DataFrame:
    """Return the first and last ingestion times and distinct fetch count per trimmed title."""
    ingested_ts = parse_iso_timestamp("ingested_at")
    return (
        usable_titles(headlines)
        .groupBy("title")
        .agg(
            F.min(ingested_ts).alias("first_seen"),
            F.max(ingested_ts).alias("last_seen"),
            F.count_distinct("fetch_id").alias("fetch_count"),
        )
    )


def title_history(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build the initial history table with each title's fetch statistics and sentiment score."""
    scored = score_sentiment(title_fetch_stats(headlines), lexicon)
    return scored.withColumn("outcome", F.lit("kept")).select(*_HISTORY_COLUMNS)


def merge_title_history(
    history: DataFrame, headlines: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Upsert newly fetched headlines into the title history table.

    Only new titles are scored, and ``history`` is not shuffled unless the new batch is also large.
    """
    batch_lookup = Lookup(
        title_fetch_stats(headlines).select("title", F.struct("*").alias("new")),
        "title",
    )
    updated_history = batch_lookup.join_onto(
        history, spread_by=None, how="left"
    ).withColumns(
        {
            "first_seen": F.least("first_seen", "new.first_seen"),
            "last_seen": F.greatest("last_seen", "new.last_seen"),
            "fetch_count": F.col("fetch_count") + F.zeroifnull("new.fetch_count"),
            "outcome": F.when(F.isnull("new"), "kept").otherwise("updated"),
        }
    )
    matched_titles = batch_lookup.join_onto(
        history.select("title"), spread_by=None, how="left_semi"
    )
    new_titles = batch_lookup.table.join(matched_titles, "title", "left_anti").select(
        "new.*"
    )
    inserts = score_sentiment(new_titles, lexicon).withColumn(
        "outcome", F.lit("inserted")
    )
    return updated_history.select(*_HISTORY_COLUMNS).unionByName(inserts)


def extreme_headlines(
    headlines: DataFrame, lexicon: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most positive and ``k`` most negative titles per sector and week."""
    weekly_counts = (
        headlines.groupBy(publish_week().alias("week_start"), "title")
        .agg(F.count("*").alias("headline_count"))
        .dropna()
    )
    non_neutral_titles = classify_titles(weekly_counts, lexicon).filter(
        F.col("sentiment_label") != "neutral"
    )
    group_cols = ["week_start", "sector", "sentiment_label"]
    order_cols = [F.abs("sentiment_score").desc(), "title"]
    return top_per_group(
        non_neutral_titles, group_cols, order_cols, k, "title_rank"
    ).select(*group_cols, "title_rank", "title", "sentiment_score", "headline_count")
