"""Sentiment time series.

All window functions run over counts pre-aggregated by day or refresh, so window size depends on
the date range rather than the number of headlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundmood.functions.measures import (
    index_label,
    isi_score,
    net_count,
    net_index,
    percent,
)
from fundmood.functions.times import parse_iso_timestamp, publish_day, refresh_slot
from fundmood.operators.mood import COUNT_COLUMNS, aggregate_sentiment

WEEK_DAYS = 7


def daily_sector_counts(scored: DataFrame) -> DataFrame:
    """Aggregate sentiment counts by sector and publication date, excluding undated headlines."""
    return aggregate_sentiment(
        scored, "sector", publish_day().alias("publish_day")
    ).dropna(subset="publish_day")


def sector_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-sector range window, with offsets in calendar days from the current row."""
    sector_window = Window.partitionBy("sector").orderBy(F.unix_date("publish_day"))
    return sector_window.rangeBetween(start_offset, end_offset)


def net_index_over_window(window: WindowSpec) -> Column:
    """Return the net index of all headlines in the window, or null if there are none."""
    return percent(
        F.sum(net_count()).over(window), F.sum("headline_count").over(window)
    )


def index_by_refresh(scored: DataFrame) -> DataFrame:
    """Compute the cumulative sentiment index as of each three-hourly refresh."""
    window_start = refresh_slot(parse_iso_timestamp("ingested_at")).alias(
        "window_start"
    )
    cumulative_window = Window.orderBy("window_start")
    index = isi_score()
    label_changed = F.col("isi_label") != F.lag("isi_label").over(cumulative_window)
    return (
        aggregate_sentiment(scored, window_start)
        .dropna(subset="window_start")
        .withColumn("new_headlines", F.col("headline_count"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in COUNT_COLUMNS}
        )
        .select(
            "window_start",
            "new_headlines",
            F.col("headline_count").alias("total_headlines"),
            index,
            index_label(index),
        )
        .withColumn("label_changed", F.coalesce(label_changed, F.lit(False)))
    )


def sector_momentum(daily_counts: DataFrame) -> DataFrame:
    """Compute each sector's daily index, rolling 7-day index and week-over-week change."""
    current_week = sector_day_window(1 - WEEK_DAYS, 0)
    previous_week = sector_day_window(1 - 2 * WEEK_DAYS, -WEEK_DAYS)
    return daily_counts.select(
        "sector",
        "publish_day",
        "headline_count",
        net_index(),
        F.sum("headline_count").over(current_week).alias("week_count"),
        net_index_over_window(current_week).alias("week_index"),
        (
            net_index_over_window(current_week) - net_index_over_window(previous_week)
        ).alias("momentum"),
    )


def index_regimes(daily_counts: DataFrame) -> DataFrame:
    """Group each sector's consecutive days with the same index label. A missing day ends a run."""
    # Gaps and islands: the date minus the row number is constant within a run, so it is the run ID.
    row_num = F.row_number().over(
        Window.partitionBy("sector", "isi_label").orderBy("publish_day")
    )
    return (
        daily_counts.withColumn("isi_label", index_label(isi_score()))
        .withColumn("run", F.unix_date("publish_day") - row_num)
        .groupBy("sector", "isi_label", "run")
        .agg(
            F.min("publish_day").alias("first_day"),
            F.max("publish_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("headline_count").alias("headline_count"),
        )
        .select(
            "sector",
            "first_day",
            "last_day",
            "isi_label",
            "day_count",
            "headline_count",
        )
    )


def coverage_spikes(
    daily_counts: DataFrame,
    baseline_days: int = 28,
    min_active_days: int = 7,
    min_z: float = 3.0,
) -> DataFrame:
    """Return days when a sector's volume z-score against its trailing baseline exceeds ``min_z``."""
    baseline = sector_day_window(-baseline_days, -1)
    # Days without headlines count as zero in these sums. Decimals keep the variance exact at scale.
    count = F.col("headline_count").cast("decimal(15, 0)")
    total = F.sum(count).over(baseline)
    sum_squares = F.sum(count * count).over(baseline)
    scaled_stddev = F.sqrt(sum_squares * baseline_days - total * total)
    return (
        daily_counts.select(
            "sector",
            "publish_day",
            "headline_count",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            F.try_divide(
                (count * baseline_days - total).cast("double"), scaled_stddev
            ).alias("z_score"),
            net_index(),
            F.count("*").over(baseline).alias("active_days"),
        )
        .filter((F.col("active_days") >= min_active_days) & (F.col("z_score") > min_z))
        .drop("active_days")
    )
