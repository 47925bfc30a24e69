"""Dashboard datasets, all derived from five small rollups."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.functions.display import format_card, format_kpi
from fundmood.functions.reshape import explode_rows
from fundmood.operators import funding, mood
from fundmood.operators.funding import Selection

_SUMMARY_TEMPLATE = (
    "%s startups in %d sectors are tracked, and %s is the leader in capital raised."
    " The mood of %s headlines is %s, with the sentiment index at %s."
)

# Maps each charted dataset to its (dimension columns, measure columns).
CHART_COLUMNS = {
    "map": (["country_code"], ["startup_count", "total_funding", "log_funding"]),
    "sectors": (["sector"], ["startup_count", "total_funding", "avg_funding"]),
    "trends": (["sector", "founded_year"], ["total_funding"]),
    "funnel": (["stage"], ["stage_count", "percent_of_seed"]),
    "sentiment": (["sentiment_label"], ["headline_count", "avg_score", "share_pct"]),
    "snapshot": (
        [],
        [
            "total_startups",
            "sector_count",
            "total_funding",
            "avg_deal",
            "total_headlines",
            "isi_score",
        ],
    ),
}


class Rollups(NamedTuple):
    """Pre-aggregated tables that can serve any sector selection without the source data."""

    funding: DataFrame
    trends: DataFrame
    funnel: DataFrame
    sentiment: DataFrame
    headlines: DataFrame


def compute_rollups(funding_records: DataFrame, scored: DataFrame) -> Rollups:
    """Compute the rollups from funding records and scored headlines."""
    return assemble_rollups(
        funding.funding_by_sector_country(funding_records),
        funding.sector_trends(funding_records),
        funding.funnel_counts(funding_records),
        mood.sentiment_distribution(scored),
    )


def assemble_rollups(
    by_sector_country: DataFrame,
    trends: DataFrame,
    funnel: DataFrame,
    distribution: DataFrame,
) -> Rollups:
    """Combine the three funding rollups with the two derived from a sentiment distribution."""
    shares = mood.sentiment_share(distribution)
    headline_total = shares.agg(F.zeroifnull(F.sum("headline_count")).alias("total"))
    return Rollups(by_sector_country, trends, funnel, shares, headline_total)


def control_totals(rollups: Rollups) -> DataFrame:
    """Return each rollup's row count and control total, for reconciling a refresh."""
    control_exprs = {
        "funding": F.col("total_funding"),
        "trends": F.col("total_funding"),
        "funnel": sum(map(F.col, rollups.funnel.columns)),
        "sentiment": F.col("headline_count"),
        "headlines": F.col("total"),
    }
    rollup_totals = (
        table.agg(
            F.lit(name).alias("rollup_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(control_exprs[name]))
            .cast("double")
            .alias("control_total"),
        )
        for name, table in rollups._asdict().items()
    )
    return reduce(DataFrame.unionByName, rollup_totals)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge the columns of DataFrames with at most one row each into one row, without a join."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def funding_totals(
    by_sector_country: DataFrame, sectors: Selection = None
) -> DataFrame:
    """Return one row with the funding KPIs and ``top_sector`` for the selected sectors."""
    kpis = [expr.alias(name) for name, expr in funding.kpi_aggregates(sectors).items()]
    top_sector = F.min_by("sector", "funding_rank").alias("top_sector")
    return funding.sector_rollup(by_sector_country, sectors).agg(*kpis, top_sector)


def market_snapshot(rollups: Rollups, sectors: Selection = None) -> DataFrame:
    """Return one row of KPIs and an executive ``summary``, which is null if no sectors match."""
    index = mood.sentiment_index(rollups.sentiment).drop(
        "positive_count", "negative_count"
    )
    summary = F.format_string(
        _SUMMARY_TEMPLATE,
        format_kpi(F.col("total_startups"), "count"),
        "sector_count",
        "top_sector",
        format_kpi(F.col("total_headlines"), "count"),
        "tone",
        format_kpi(F.col("isi_score"), "percent"),
    )
    kpis = combine_single_rows(funding_totals(rollups.funding, sectors), index)
    return kpis.withColumn("summary", F.when(F.col("sector_count") > 0, summary))


def kpi_cards(snapshot: DataFrame) -> DataFrame:
    """Build the five KPI cards at the top of the dashboard from the ``market_snapshot`` row."""

    def build_card(
        label: str, kpi_col: str, style: str, *suffix_cols: str
    ) -> dict[str, object]:
        text = F.concat_ws("  ", format_card(F.col(kpi_col), style), *suffix_cols)
        return {
            "card_label": label,
            "amount": F.col(kpi_col).cast("double"),
            "card_text": text,
        }

    cards = [
        build_card("Total Startups", "total_startups", "count"),
        build_card("Total Funding", "total_funding", "billions"),
        build_card("Avg Deal Size", "avg_deal", "millions"),
        build_card("ISI Score", "isi_score", "percent", "isi_label"),
        build_card("Headlines Processed", "total_headlines", "count"),
    ]
    return snapshot.select(
        explode_rows({"card_no": n, **card} for n, card in enumerate(cards, 1))
    )


def report_tables(rollups: Rollups, sectors: Selection = None) -> dict[str, DataFrame]:
    """Return all dashboard datasets by name. Funnel and sentiment data ignore ``sectors``."""
    options = funding.sector_options(rollups.funding)
    snapshot = market_snapshot(rollups, sectors)
    return {
        "options": options,
        "snapshot": snapshot,
        "cards": kpi_cards(snapshot),
        "map": funding.country_rollup(rollups.funding, sectors),
        "trends": funding.trend_series(
            funding.select_sectors(rollups.trends, sectors, options)
        ),
        "sectors": funding.sectors_by_funding(
            funding.sector_rollup(rollups.funding, sectors)
        ),
        "funnel": funding.funnel_conversion(funding.funnel_stages(rollups.funnel)),
        "sentiment": rollups.sentiment,
        "breakdown": mood.sentiment_breakdown(rollups.sentiment),
    }


def report_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the charted measures of ``report_tables`` into (dataset, item, measure, amount)."""
    unpivoted_tables = (
        tables[dataset].select(
            F.lit(dataset).alias("dataset"),
            (F.concat_ws(":", *dimensions) if dimensions else F.lit("all")).alias(
                "item"
            ),
            explode_rows(
                {"measure": m, "amount": F.col(m).cast("double")} for m in measures
            ),
        )
        for dataset, (dimensions, measures) in CHART_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, unpivoted_tables)
