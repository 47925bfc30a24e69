"""Drill-downs into the funding records: growth, progression, subtotals and concentration."""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.measures import percent
from fundmood.functions.reshape import explode_rows
from fundmood.operators.funding import FIRST_YEAR, LAST_YEAR, valid_funding
from fundmood.operators.ranks import top_per_group, value_at_percentile, value_positions
from fundmood.schemas import STAGES

# One-letter code for each dimension in a subtotal's grain label.
GRAIN_LETTERS = {"sector": "s", "country_code": "c", "founded_year": "y"}


def funding_growth(
    trends: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Compute growth, share and running total per sector and year, filling missing years with 0."""
    by_year = F.map_from_entries(
        F.collect_list(F.struct("founded_year", "total_funding"))
    )
    filled = (
        trends.groupBy("sector")
        .agg(by_year.alias("by_year"))
        .withColumn("founded_year", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumn(
            "total_funding", F.zeroifnull(F.try_element_at("by_year", "founded_year"))
        )
        .drop("by_year")
    )
    amount = F.col("total_funding")
    sector_window = Window.partitionBy("sector").orderBy("founded_year")
    prev_amount = F.lag(amount).over(sector_window)
    return filled.withColumns(
        {
            "growth_pct": percent(amount - prev_amount, prev_amount),
            "share_pct": percent(
                amount, F.sum(amount).over(Window.partitionBy("founded_year"))
            ),
            "running_total": F.sum(amount).over(sector_window),
        }
    )


def cohort_progression(
    funding: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Count records that reached, advanced from or skipped each stage, per sector and founding year."""
    transitions = []
    for stage, next_stage in pairwise(STAGES):
        reached_stage, reached_next = (
            F.zeroifnull(STAGES[name]) > 0 for name in (stage, next_stage)
        )
        transitions.append(
            {
                "from_stage": stage,
                "reached_count": F.count_if(reached_stage),
                "advanced_count": F.count_if(reached_stage & reached_next),
                "skipped_count": F.count_if(reached_next & ~reached_stage),
            }
        )
    return (
        funding.filter(
            F.isnotnull("sector") & F.col("founded_year").between(start, end)
        )
        .groupBy("sector", "founded_year")
        .agg(explode_rows(transitions))
        .withColumn(
            "conversion_pct", percent(F.col("advanced_count"), F.col("reached_count"))
        )
    )


def funding_subtotals(funding: DataFrame) -> DataFrame:
    """Aggregate funding and exact distinct startups for every combination of sector, country and year.

    A cube would shuffle each name once per grain. Repartitioning by name first co-locates its
    rows, so all eight grains can count it within one partition.
    """
    grains = [
        {
            "grain": "".join(GRAIN_LETTERS[dim] for dim in grouping_set) or "all",
            **{
                dim: F.col(dim) if dim in grouping_set else None
                for dim in GRAIN_LETTERS
            },
        }
        for size in range(len(GRAIN_LETTERS) + 1)
        for grouping_set in combinations(GRAIN_LETTERS, size)
    ]
    record_count, total_funding = (
        F.sum(name).alias(name) for name in ("record_count", "total_funding")
    )
    return (
        valid_funding(funding)
        .groupBy("name", *GRAIN_LETTERS)
        .agg(
            F.count("*").alias("record_count"),
            F.sum("funding_total_usd").alias("total_funding"),
        )
        .repartition("name")
        .select("name", "record_count", "total_funding", explode_rows(grains))
        .groupBy("name", "grain", *GRAIN_LETTERS)
        .agg(record_count, total_funding)
        .groupBy("grain", *GRAIN_LETTERS)
        .agg(record_count, F.count("name").alias("startup_count"), total_funding)
    )


def top_startups(funding: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best-funded startups per sector and country, with their funding share."""
    group_cols = ["sector", "country_code"]
    startups = (
        valid_funding(funding)
        .filter(F.isnotnull("name"))
        .groupBy(*group_cols, "name")
        .agg(F.max("funding_total_usd").alias("funding"))
    )
    totals = startups.groupBy(*group_cols).agg(F.sum("funding").alias("group_funding"))
    share = percent(F.col("funding"), F.col("group_funding")).alias("share_pct")
    top_k = top_per_group(
        startups, group_cols, [F.desc("funding"), "name"], k, "startup_rank"
    )
    return top_k.join(totals, group_cols).select(
        *group_cols, "startup_rank", "name", "funding", share
    )


def funding_concentration(funding: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile, top 1% share and Gini index per sector."""
    value, below, ties, n = map(F.col, ("funding_total_usd", "below", "ties", "total"))
    total_funding = F.sum(value * ties)
    top_count = F.greatest(F.lit(0), F.least(ties, below + ties - n + F.ceil(n / 100)))
    # The sum of 2 * position - n - 1 over the sorted positions of the tied values.
    gini_weight = ties.cast("double") * (2 * below + ties - n)
    return (
        value_positions(valid_funding(funding), "funding_total_usd", ["sector"])
        .groupBy("sector")
        .agg(
            F.sum(ties).alias("record_count"),
            value_at_percentile("funding_total_usd", 50).alias("median_funding"),
            value_at_percentile("funding_total_usd", 90).alias("p90_funding"),
            percent(F.sum(value * top_count), total_funding).alias("top_share_pct"),
            (F.sum(value * gini_weight) / (F.sum(ties) * total_funding)).alias("gini"),
        )
    )
