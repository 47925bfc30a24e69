"""Extract and aggregate funding announcements from headlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.measures import percent
from fundmood.functions.text import SPACE_CLASS, name_key
from fundmood.operators.funding import valid_funding
from fundmood.operators.mentions import NameIndex, with_name_key
from fundmood.operators.sectors import tag_title_sector

# Base-10 exponent for each amount suffix.
UNIT_EXPONENTS = {"k": 3, "million": 6, "m": 6, "billion": 9, "b": 9}

_ANNOUNCEMENT_PATTERN = (
    rf"(?:raises|secures|closes)[{SPACE_CLASS}]++\$(\d++(?:,\d{{3}})*+(?:\.\d++)?)"
    rf"(?:[{SPACE_CLASS}]*+({'|'.join(UNIT_EXPONENTS)})(?!\p{{L}}))?"
)
_STAGE_PATTERN = r"(?<![^ ])(?:seed|series [a-d])(?![^ ])"


def extract_announced_amount(title: Column | str) -> Column:
    """Extract the first announced amount in USD (e.g. "raises $2.5M"), or null if there is none."""
    number, unit = (
        F.regexp_extract(F.lower(title), _ANNOUNCEMENT_PATTERN, group)
        for group in (1, 2)
    )
    exponents = F.create_map(
        *(F.lit(x) for pair in UNIT_EXPONENTS.items() for x in pair)
    )
    # Parse as scientific notation ("2.5e6") to avoid rounding errors from multiplying doubles.
    amount_str = F.concat_ws(
        "e", F.replace(number, F.lit(",")), F.try_element_at(exponents, unit)
    )
    return amount_str.try_cast("double")


def extract_announced_stage(title: Column | str) -> Column:
    """Extract the first whole-word funding stage (Seed to Series D), or null if there is none."""
    return F.initcap(F.regexp_substr(name_key(title), F.lit(_STAGE_PATTERN)))


def filter_announcements(headlines: DataFrame) -> DataFrame:
    """Keep headlines that announce an amount. A cheap prefilter skips the regex for most rows."""
    return headlines.filter(
        F.col("title").contains("$") & F.lower("title").rlike(_ANNOUNCEMENT_PATTERN)
    )


def extract_announced_rounds(headlines: DataFrame) -> DataFrame:
    """Extract the amount, stage and sector from each distinct title that announces funding."""
    titles = (
        filter_announcements(headlines)
        .groupBy("title")
        .agg(F.count("*").alias("headline_count"))
    )
    return tag_title_sector(titles).select(
        "title",
        extract_announced_amount("title").alias("amount_usd"),
        extract_announced_stage("title").alias("stage"),
        "sector",
        "headline_count",
    )


def announced_funding_by_sector(funding: DataFrame, headlines: DataFrame) -> DataFrame:
    """Compare each sector's share of announced funding with its share of historical funding.

    An announcement is attributed to the startup named before the verb, using the longest name
    if several match. The sector comes from that startup's highest-funded record. Deals are
    deduplicated across headlines by startup, amount and stage.
    """
    funded = valid_funding(funding)
    primary_sector = F.max(F.struct("funding_total_usd", "sector"))["sector"]
    startups = (
        with_name_key(funded).groupBy("name_key").agg(primary_sector.alias("sector"))
    )
    announcements = filter_announcements(headlines).select(
        F.split(F.lower("title"), _ANNOUNCEMENT_PATTERN, 2)[0].alias("title"),
        extract_announced_amount("title").alias("amount_usd"),
        extract_announced_stage("title").alias("stage"),
    )
    longest_match = F.max(F.struct(F.length("name_key"), "name_key", "sector")).alias(
        "startup"
    )
    announced = (
        NameIndex(startups)
        .find(announcements.distinct())
        .groupBy("title_id", "amount_usd", "stage")
        .agg(longest_match)
        .select("startup.name_key", "startup.sector", "amount_usd", "stage")
        .distinct()
        .groupBy("sector")
        .agg(
            F.count("*").alias("deal_count"), F.sum("amount_usd").alias("fresh_funding")
        )
    )
    historical = funded.groupBy("sector").agg(
        F.sum("funding_total_usd").alias("past_funding")
    )
    share_cols = {
        f"{period}_share_pct": percent(
            F.col(column), F.sum(column).over(Window.partitionBy())
        )
        for period, column in (("past", "past_funding"), ("fresh", "fresh_funding"))
    }
    return (
        historical.join(announced, "sector", "left").fillna(0).withColumns(share_cols)
    )
