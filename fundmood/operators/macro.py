"""Comparisons of funding and sentiment with interest rates and price levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.measures import correlation, isi_score
from fundmood.functions.times import publish_day, utc_day
from fundmood.operators.funding import FIRST_YEAR, LAST_YEAR
from fundmood.operators.mood import aggregate_sentiment

HOME_COUNTRY = "USA"

# Maps each series to the output column that holds its reading's reference month.
SERIES_MONTHS = {"interest_rate": "rate_month", "cpi": "cpi_month"}


def yearly_means(macro: DataFrame, series: str) -> DataFrame:
    """Average a series by country and year, using the latest non-null reading for each month."""
    return (
        macro.filter((F.col("series_name") == series) & F.isnotnull("reading"))
        .groupBy("country_code", "month_start")
        .agg(F.max_by("reading", "released_at").alias("reading"))
        .groupBy("country_code", F.year("month_start").alias("year"))
        .agg(F.avg("reading").alias("reading"))
    )


def real_funding_trends(
    trends: DataFrame,
    macro: DataFrame,
    base_year: int = LAST_YEAR,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Convert funding trends to ``base_year`` dollars using each founding year's CPI."""
    yearly_cpi = yearly_means(macro.filter(F.col("country_code") == country), "cpi")
    base_cpi = F.max(F.when(F.col("year") == base_year, F.col("reading")))
    deflators = yearly_cpi.select(
        F.col("year").alias("founded_year"),
        F.col("reading").alias("price_level"),
        base_cpi.over(Window.partitionBy("country_code")).alias("base_level"),
    )
    real_funding = F.try_divide(
        F.col("total_funding") * F.col("base_level"), "price_level"
    )
    trends_with_cpi = trends.join(deflators, "founded_year", "left")
    return trends_with_cpi.withColumn("real_funding", real_funding).drop("base_level")


def funding_vs_interest_rate(
    funding: DataFrame,
    macro: DataFrame,
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_YEAR,
) -> DataFrame:
    """Correlate each founding-year cohort's log funding with that year's rate, per country."""
    year = F.col("founded_year")
    cohorts = (
        funding.filter(
            year.between(start_year, end_year) & (F.col("funding_total_usd") > 0)
        )
        .groupBy("country_code", year.alias("year"))
        .agg(F.sum("funding_total_usd").alias("capital"))
    )
    return (
        cohorts.join(yearly_means(macro, "interest_rate"), ["country_code", "year"])
        .groupBy("country_code")
        .agg(
            F.count("*").alias("year_count"),
            F.avg("reading").alias("mean_rate"),
            correlation(F.col("reading"), F.log10("capital")).alias("correlation"),
        )
    )


def index_with_macro(
    scored: DataFrame, macro: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the daily sentiment index with the latest macro readings released before each day.

    This is an as-of join: releases and daily aggregates are unioned into one timeline, with at
    most two rows per day, and the latest reading is forward-filled.
    """
    release = F.struct("month_start", "released_at", "reading")
    daily_releases = (
        macro.filter((F.col("country_code") == country) & F.isnotnull("reading"))
        .groupBy((utc_day("released_at") + 1).alias("publish_day"))
        .agg(
            *(
                F.max(F.when(F.col("series_name") == s, release)).alias(s)
                for s in SERIES_MONTHS
            )
        )
    )
    daily_sentiment = aggregate_sentiment(
        scored, publish_day().alias("publish_day")
    ).dropna(subset="publish_day")
    reading_cols = []
    for series, month_col in SERIES_MONTHS.items():
        latest = F.max(series).over(Window.orderBy("publish_day"))
        reading_cols += [
            latest["reading"].alias(series),
            latest["month_start"].alias(month_col),
        ]
    return (
        daily_sentiment.unionByName(daily_releases, allowMissingColumns=True)
        .select("publish_day", "headline_count", isi_score(), *reading_cols)
        .dropna(subset="headline_count")
    )
