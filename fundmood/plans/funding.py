"""Queries on the funding records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmood.operators import cohorts, funding, grouping, macro, quality
from fundmood.plans.inputs import EXAMPLE_SELECTION, Inputs

KPI_SELECTIONS = {
    "default": None,
    "health_climate": ["Healthcare", "CleanTech"],
    "aerospace": ["Aerospace"],
}


def valid_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records used for the sector and country aggregates."""
    return funding.valid_funding(Inputs(spark, data_dir).funding)


def trend_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records used for the trend chart."""
    return funding.trend_population(Inputs(spark, data_dir).funding)


def funding_by_sector_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate startup counts, total funding and per-stage funding by sector and country."""
    return Inputs(spark, data_dir).by_sector_country


def sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime funding by sector and founding year, sorted for plotting."""
    return funding.trend_series(funding.sector_trends(Inputs(spark, data_dir).funding))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend series for the default selection, which only has sectors with country data."""
    inputs = Inputs(spark, data_dir)
    options = funding.sector_options(inputs.by_sector_country)
    trends = funding.sector_trends(inputs.funding)
    return funding.trend_series(funding.select_sectors(trends, options=options))


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the number of funded records at each stage."""
    return funding.funnel_counts(Inputs(spark, data_dir).funding)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stage counts into five rows, from Seed to Series D."""
    return funding.funnel_stages(funnel_counts(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each funnel stage's count as a percentage of the Seed count."""
    return funding.funnel_conversion(funnel_stages(spark, data_dir))


def sector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable sectors in sorted order."""
    return funding.sector_options(Inputs(spark, data_dir).by_sector_country)


def select_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the sector and country aggregates to ``EXAMPLE_SELECTION``."""
    return funding.select_sectors(
        Inputs(spark, data_dir).by_sector_country, EXAMPLE_SELECTION
    )


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable sectors with their funding rank, sorted by ascending funding."""
    by_sector = funding.sector_rollup(Inputs(spark, data_dir).by_sector_country)
    return funding.sectors_by_funding(by_sector)


def sectors_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sector bar chart data for ``EXAMPLE_SELECTION``, sorted by ascending funding."""
    by_sector = funding.sector_rollup(
        Inputs(spark, data_dir).by_sector_country, EXAMPLE_SELECTION
    )
    return funding.sectors_by_funding(by_sector).select("sector", "total_funding")


def top_funded_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable sector with the highest total funding."""
    by_sector = funding.sector_rollup(Inputs(spark, data_dir).by_sector_country)
    return funding.top_funded_sector(by_sector)


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate startup counts and funding by country for the world map."""
    return funding.country_rollup(Inputs(spark, data_dir).by_sector_country)


def funding_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs and their display strings for each entry in ``KPI_SELECTIONS``."""
    return funding.funding_kpis(
        Inputs(spark, data_dir).by_sector_country, KPI_SELECTIONS
    )


def funding_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funding growth, share and running total per sector and founding year."""
    return cohorts.funding_growth(
        funding.sector_trends(Inputs(spark, data_dir).funding)
    )


def cohort_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stage-to-stage conversion rates per sector and founding year."""
    return cohorts.cohort_progression(Inputs(spark, data_dir).funding)


def funding_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding and distinct startups over a cube of sector, country and founding year."""
    return cohorts.funding_subtotals(Inputs(spark, data_dir).funding)


def top_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten startups by funding per sector and country."""
    return cohorts.top_startups(Inputs(spark, data_dir).funding)


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's median and p90 funding, top 1% share and Gini coefficient."""
    return cohorts.funding_concentration(Inputs(spark, data_dir).funding)


def real_funding_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflation-adjusted funding trends in constant 2015 dollars."""
    inputs = Inputs(spark, data_dir)
    return macro.real_funding_trends(
        funding.sector_trends(inputs.funding), inputs.macro
    )


def funding_vs_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate cohort funding with the founding year's interest rate for each country."""
    inputs = Inputs(spark, data_dir)
    return macro.funding_vs_interest_rate(inputs.funding, inputs.macro)


def validate_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and funding affected by each filter or data quality rule."""
    return quality.validate_funding(Inputs(spark, data_dir).funding)


def startup_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records that refer to the same startup using fuzzy name matching."""
    return grouping.startup_name_groups(Inputs(spark, data_dir).funding)
