"""Sentiment summaries of scored headlines.

All summaries derive from additive counts and sums. These allow map-side partial aggregation,
so only a few rows per group are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.display import format_kpi
from fundmood.functions.measures import (
    LABELS,
    avg_score,
    index_label,
    index_tone,
    isi_score,
    percent,
)

COUNT_COLUMNS = ("headline_count", "positive_count", "negative_count")


def label_counts(weight_col: str | None = None) -> list[Column]:
    """Build total, positive and negative count aggregates, weighted by ``weight_col`` if given."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    label = F.col("sentiment_label")
    count_exprs = (
        weight,
        F.when(label == "positive", weight),
        F.when(label == "negative", weight),
    )
    return [
        F.zeroifnull(F.sum(c)).alias(name)
        for c, name in zip(count_exprs, COUNT_COLUMNS)
    ]


def summed_counts() -> list[Column]:
    """Build aggregates that roll up label counts from a finer grain."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def aggregate_sentiment(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute label counts and the score sum for each group of scored headlines."""
    return scored.groupBy(*keys).agg(
        *label_counts(), F.sum("sentiment_score").alias("score_sum")
    )


def total_headlines(scored: DataFrame) -> DataFrame:
    """Return a single row with the ``total`` number of headlines."""
    return scored.agg(F.count("*").alias("total"))


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Return the headline count and mean score for each label present in the data."""
    return distribution_from_counts(aggregate_sentiment(scored, "sentiment_label"))


def distribution_from_counts(counts_by_label: DataFrame) -> DataFrame:
    """Compute ``sentiment_distribution`` from per-label aggregates."""
    return counts_by_label.select("sentiment_label", "headline_count", avg_score())


def sentiment_share(distribution: DataFrame) -> DataFrame:
    """Add each label's percentage of all headlines."""
    total_count = F.sum("headline_count").over(Window.partitionBy())
    return distribution.withColumn(
        "share_pct", percent(F.col("headline_count"), total_count)
    )


def sentiment_index(distribution: DataFrame) -> DataFrame:
    """Return the investor sentiment index as one row. Neutral headlines pull it toward zero."""
    index = isi_score()
    return distribution.agg(*label_counts("headline_count")).select(
        F.col("headline_count").alias("total_headlines"),
        "positive_count",
        "negative_count",
        index,
        index_label(index),
        index_tone(index),
    )


def sentiment_breakdown(distribution: DataFrame) -> DataFrame:
    """Pivot each label's count, mean score and card text into one row; missing labels are null."""
    card_text = F.format_string(
        "%s: %s headlines, %s",
        F.initcap("sentiment_label"),
        format_kpi(F.col("headline_count"), "count"),
        format_kpi(F.col("avg_score"), "score"),
    )

    def pivot_value(label: str, value: Column, suffix: str) -> Column:
        return F.max(F.when(F.col("sentiment_label") == label, value)).alias(
            f"{label}_{suffix}"
        )

    metrics = {"count": F.col("headline_count"), "avg": F.col("avg_score")}
    return distribution.agg(
        *(
            pivot_value(label, value, suffix)
            for label in LABELS
            for suffix, value in metrics.items()
        ),
        *(pivot_value(label, card_text, "card") for label in LABELS),
    )


def with_funding_sector(by_news_sector: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the ``funding_sector`` mapped to each row's news ``sector``, or null if unmapped."""
    mapping = crosswalk.select(F.col("news_sector").alias("sector"), "funding_sector")
    return by_news_sector.join(mapping, "sector", "left")


def sector_sentiment(scored: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute headline counts, mean score and sentiment index for each news sector."""
    index = isi_score()
    return with_funding_sector(aggregate_sentiment(scored, "sector"), crosswalk).select(
        "sector",
        "funding_sector",
        *COUNT_COLUMNS,
        avg_score(),
        index,
        index_label(index),
    )
