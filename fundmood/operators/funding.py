"""Funding metrics for the dashboard.

Each base aggregate filters its input differently, so their totals may differ. The second-level
rollups sum the first level's distinct counts, so a name in two groups is counted twice. Their
windows have one row per sector or stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.display import format_kpi
from fundmood.functions.measures import log_funding, percent, safe_ratio
from fundmood.functions.reshape import explode_rows
from fundmood.schemas import STAGES

# The catch-all sector (excluded from the selection options) and the trend chart's year range.
CATCH_ALL_SECTOR = "Other"
FIRST_YEAR, LAST_YEAR = 2000, 2015

Selection = Sequence[str] | None


def valid_funding(funding: DataFrame) -> DataFrame:
    """Filter to records with a country, a sector and positive funding."""
    has_dimensions = (F.col("country_code") != "") & F.col("sector").isNotNull()
    return funding.filter(has_dimensions & (F.col("funding_total_usd") > 0))


def trend_population(
    funding: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Filter to funded records in a named sector, founded in the year range. Country is optional."""
    in_year_range = F.col("founded_year").between(start, end)
    return funding.filter(
        in_year_range & is_selected(None) & (F.col("funding_total_usd") > 0)
    )


def funding_by_sector_country(funding: DataFrame) -> DataFrame:
    """Aggregate distinct startups, total funding and per-stage funding by sector and country."""
    return with_avg_funding(funding_sums(funding))


def funding_sums(funding: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute the counts and sums for ``funding_by_sector_country`` within each ``per`` group."""
    stage_totals = {
        f"total_{_slugify(stage)}": column for stage, column in STAGES.items()
    }
    return (
        valid_funding(funding)
        .groupBy(*per, "sector", "country_code")
        .agg(
            F.count_distinct("name").alias("startup_count"),
            F.sum("funding_total_usd").alias("total_funding"),
            F.count("*").alias("record_count"),
            *(
                F.sum(column).alias(total_col)
                for total_col, column in stage_totals.items()
            ),
        )
    )


def with_avg_funding(sums: DataFrame) -> DataFrame:
    """Replace ``record_count`` with ``avg_funding`` per record, rounded to two decimal places."""
    mean = F.round(F.col("total_funding") / F.col("record_count"), 2)
    return sums.withColumn("record_count", mean).withColumnRenamed(
        "record_count", "avg_funding"
    )


def sector_trends(
    funding: DataFrame,
    start: int = FIRST_YEAR,
    end: int = LAST_YEAR,
    per: Sequence[str] = (),
) -> DataFrame:
    """Sum lifetime funding by founding year and sector."""
    cohorts = trend_population(funding, start, end).groupBy(
        *per, "founded_year", "sector"
    )
    return cohorts.agg(F.sum("funding_total_usd").alias("total_funding"))


def trend_series(trends: DataFrame) -> DataFrame:
    """Sort the trends for plotting. Missing years are not filled in."""
    return trends.orderBy("founded_year", "sector")


def funnel_counts(funding: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count the records funded at each stage independently, in one row per ``per`` group."""
    return funding.groupBy(*per).agg(
        *(
            F.count_if(F.col(c) > 0).alias(f"{_slugify(stage)}_count")
            for stage, c in STAGES.items()
        )
    )


def funnel_stages(counts: DataFrame) -> DataFrame:
    """Unpivot the ``funnel_counts`` row into five rows, from Seed to Series D."""
    return counts.select(
        explode_rows(
            {
                "stage_order": order,
                "stage": stage,
                "stage_count": F.col(f"{_slugify(stage)}_count"),
            }
            for order, stage in enumerate(STAGES, start=1)
        )
    )


def funnel_conversion(stages: DataFrame) -> DataFrame:
    """Add each stage's count as a percentage of the Seed count. Values can exceed 100."""
    seed_count = F.first("stage_count").over(Window.orderBy("stage_order"))
    return stages.withColumn(
        "percent_of_seed", percent(F.col("stage_count"), seed_count)
    )


def is_selected(sectors: Selection) -> Column:
    """Return a predicate for the selected sectors. ``None`` selects all but the catch-all sector."""
    if sectors is None:
        return F.col("sector") != CATCH_ALL_SECTOR
    if isinstance(sectors, str) or not sectors:
        raise ValueError("a selection is a list of one or more sectors")
    return F.col("sector").isin(*sectors)


def sector_options(by_sector_country: DataFrame) -> DataFrame:
    """Return the selectable sectors, sorted by name."""
    return (
        by_sector_country.filter(is_selected(None))
        .select("sector")
        .distinct()
        .orderBy("sector")
    )


def select_sectors(
    df: DataFrame, sectors: Selection = None, options: DataFrame | None = None
) -> DataFrame:
    """Filter to the selected sectors, defaulting to all sectors in ``options`` if given."""
    if sectors is None and options is not None:
        return df.join(options, "sector", "left_semi").select(*df.columns)
    return df.filter(is_selected(sectors))


def sector_rollup(by_sector_country: DataFrame, sectors: Selection = None) -> DataFrame:
    """Rank the selected sectors by total funding. ``avg_funding`` is the mean of country means."""
    rank_window = Window.orderBy(F.desc("total_funding"), "sector")
    return (
        select_sectors(by_sector_country, sectors)
        .groupBy("sector")
        .agg(*_totals(), F.avg("avg_funding").alias("avg_funding"))
        .withColumn("funding_rank", F.row_number().over(rank_window))
    )


def sectors_by_funding(by_sector: DataFrame) -> DataFrame:
    """Sort sectors by ascending total funding for plotting."""
    return by_sector.orderBy("total_funding", "sector")


def top_funded_sector(by_sector: DataFrame) -> DataFrame:
    """Return the sector with the highest total funding, breaking ties by name."""
    return by_sector.filter(F.col("funding_rank") == 1).select(
        "sector", "total_funding"
    )


def country_rollup(
    by_sector_country: DataFrame, sectors: Selection = None
) -> DataFrame:
    """Sum startups and funding per country, adding ``log_funding`` for the map's colour scale."""
    countries = (
        select_sectors(by_sector_country, sectors)
        .groupBy("country_code")
        .agg(*_totals())
    )
    return countries.withColumn("log_funding", log_funding(F.col("total_funding")))


def kpi_aggregates(sectors: Selection = None) -> dict[str, Column]:
    """Return a selection's KPI aggregate expressions, which expect one row per sector."""
    in_selection = is_selected(sectors)
    total_startups = F.zeroifnull(F.sum(F.when(in_selection, F.col("startup_count"))))
    total_funding = F.zeroifnull(F.sum(F.when(in_selection, F.col("total_funding"))))
    return {
        "total_startups": total_startups,
        "sector_count": F.count_if(in_selection),
        "total_funding": total_funding,
        "avg_deal": safe_ratio(total_funding, total_startups),
    }


def funding_kpis(
    by_sector_country: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute one row of KPIs and display strings per named selection, in a single pass."""
    return (
        by_sector_country.groupBy("sector")
        .agg(*_totals())
        .agg(
            explode_rows(
                {"selection": name, **kpi_aggregates(s)}
                for name, s in selections.items()
            )
        )
        .withColumns(
            {
                "startups_text": format_kpi(F.col("total_startups"), "count"),
                "funding_text": format_kpi(F.col("total_funding"), "billions"),
                "deal_text": format_kpi(F.col("avg_deal"), "millions"),
            }
        )
    )


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("startup_count", "total_funding")]


def _slugify(stage: str) -> str:
    return stage.lower().replace(" ", "_")
