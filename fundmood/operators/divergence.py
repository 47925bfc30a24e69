"""Divergence between news sentiment and historical funding, by sector.

Both sides are aggregated to one row per sector, or per sector and week, before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.measures import avg_score, isi_score
from fundmood.functions.times import publish_week
from fundmood.operators.mood import (
    summed_counts,
    aggregate_sentiment,
    with_funding_sector,
)
from fundmood.operators.timeline import WEEK_DAYS

MIDDLE_RANK = 0.5


def with_divergence(
    df: DataFrame, index_rank: Column, funding_rank: Column
) -> DataFrame:
    """Add both percent ranks, their difference, and ``emerging`` (high sentiment, low funding)."""
    index_col = F.col("index_rank")
    funding_col = F.col("funding_rank")
    return df.withColumns(
        {"index_rank": index_rank, "funding_rank": funding_rank}
    ).withColumns(
        {
            "divergence": index_col - funding_col,
            "emerging": (index_col > MIDDLE_RANK) & (funding_col < MIDDLE_RANK),
        }
    )


def funding_vs_sentiment(
    by_sector: DataFrame, sentiment_totals: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Join each funded sector to the aggregated sentiment of the news sectors mapped to it."""
    return by_sector.join(
        _aggregate_by_funding_sector(sentiment_totals, crosswalk), "sector", "left"
    ).select(
        "sector",
        "startup_count",
        "total_funding",
        F.zeroifnull("headline_count").alias("headline_count"),
        avg_score(),
        F.when(F.col("headline_count") > 0, isi_score()).alias("isi_score"),
    )


def market_divergence(sector_metrics: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Rank sectors with headlines by sentiment index and by funding, within each ``per`` group."""
    window = Window.partitionBy(*per)
    sectors_with_news = sector_metrics.filter(F.col("headline_count") > 0)
    return with_divergence(
        sectors_with_news.select(
            *per, "sector", "total_funding", "headline_count", "isi_score"
        ),
        index_rank=F.percent_rank().over(window.orderBy("isi_score")),
        funding_rank=F.percent_rank().over(window.orderBy("total_funding")),
    )


def weekly_divergence(
    by_sector: DataFrame, scored: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute divergence from each week's headlines, and each sector's consecutive emerging weeks."""
    weekly = aggregate_sentiment(
        scored, publish_week().alias("week_start"), "sector"
    ).dropna(subset="week_start")
    sector_metrics = by_sector.join(
        _aggregate_by_funding_sector(weekly, crosswalk, ["week_start"]), "sector"
    )
    ranked = market_divergence(
        sector_metrics.withColumn("isi_score", isi_score()), per=["week_start"]
    )

    window = Window.partitionBy("sector").orderBy("week_start")
    week = F.col("week_start")
    continues_streak = F.lag("emerging").over(window) & (
        F.lag(week).over(window) + WEEK_DAYS == week
    )
    streak_start = F.max(F.when(continues_streak, None).otherwise(week)).over(window)
    streak_length = (F.datediff(week, streak_start) / WEEK_DAYS + 1).cast("int")
    return ranked.select(
        "week_start",
        "sector",
        "headline_count",
        "isi_score",
        "divergence",
        "emerging",
        F.when(F.col("emerging"), streak_length).otherwise(0).alias("emerging_weeks"),
    )


def _aggregate_by_funding_sector(
    sentiment_totals: DataFrame, crosswalk: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Roll up sentiment counts and scores from news sectors to funding sectors."""
    return (
        with_funding_sector(sentiment_totals, crosswalk)
        .groupBy(*per, F.col("funding_sector").alias("sector"))
        .agg(*summed_counts(), F.sum("score_sum").alias("score_sum"))
    )
