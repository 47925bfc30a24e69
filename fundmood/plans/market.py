"""Queries that combine funding and news data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundmood.operators import (
    announcements,
    attention,
    backtest,
    divergence,
    mentions,
    reports,
    views,
)
from fundmood.operators.funding import sector_rollup
from fundmood.operators.mood import aggregate_sentiment
from fundmood.operators.sentiment import enrich_headlines
from fundmood.plans.inputs import EXAMPLE_SELECTION, JOB_TIME, Inputs
from fundmood.sources.funding_csv import parse_funding_lines

BACKTEST_CUTOFFS = (date(2024, 2, 1), date(2024, 3, 1), date(2024, 4, 1))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of startup, funding and news metrics."""
    inputs = Inputs(spark, data_dir)
    return reports.market_snapshot(
        reports.compute_rollups(inputs.funding, inputs.scored)
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's five KPI cards for ``EXAMPLE_SELECTION``."""
    inputs = Inputs(spark, data_dir)
    rollups = reports.compute_rollups(inputs.funding, inputs.scored)
    return reports.kpi_cards(reports.market_snapshot(rollups, EXAMPLE_SELECTION))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both temporary views in the session and describe their columns."""
    inputs = Inputs(spark, data_dir)
    views.register_views(
        inputs.funding, enrich_headlines(inputs.texts, inputs.lexicon, JOB_TIME)
    )
    return views.describe_views(spark)


def funding_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sector's historical funding with its news sentiment."""
    inputs = Inputs(spark, data_dir)
    sector_funding = sector_rollup(inputs.by_sector_country)
    sector_sentiment = aggregate_sentiment(inputs.scored, "sector")
    return divergence.funding_vs_sentiment(
        sector_funding, sector_sentiment, inputs.crosswalk
    )


def market_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sectors whose sentiment rank is above or below their funding rank."""
    return divergence.market_divergence(funding_vs_sentiment(spark, data_dir))


def weekly_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly divergence and how long each sector has been classified as emerging."""
    inputs = Inputs(spark, data_dir)
    sector_funding = sector_rollup(inputs.by_sector_country)
    return divergence.weekly_divergence(sector_funding, inputs.scored, inputs.crosswalk)


def fresh_capital_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's share of funding announced in headlines with its historical share."""
    inputs = Inputs(spark, data_dir)
    return announcements.announced_funding_by_sector(inputs.funding, inputs.headlines)


def startup_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news coverage and sentiment for each funded startup mentioned in headlines."""
    inputs = Inputs(spark, data_dir)
    return mentions.startup_mentions(inputs.funding, inputs.headlines, inputs.lexicon)


def emerging_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank startups by how high their sentiment is relative to their funding."""
    return mentions.emerging_startups(startup_mentions(spark, data_dir))


def country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's funding and the sentiment of news about its startups."""
    inputs = Inputs(spark, data_dir)
    return mentions.country_sentiment(inputs.funding, inputs.headlines, inputs.lexicon)


def funding_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate funding with news volume and sentiment for each sector."""
    inputs = Inputs(spark, data_dir)
    return mentions.funding_sentiment_correlation(
        inputs.funding, inputs.headlines, inputs.lexicon
    )


def startup_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each startup's centrality in the headline co-mention graph."""
    inputs = Inputs(spark, data_dir)
    return attention.startup_attention_rank(inputs.funding, inputs.headlines)


def backtest_emerging_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often startups flagged as emerging at each cutoff raised funding soon after."""
    inputs = Inputs(spark, data_dir)
    records = parse_funding_lines(inputs.table("funding_lines"))
    return backtest.backtest_emerging_signal(
        inputs.funding, records, inputs.headlines, inputs.lexicon, BACKTEST_CUTOFFS
    )
