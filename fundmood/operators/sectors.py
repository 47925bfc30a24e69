"""Sector tagging with the built-in taxonomies, and reports on their keyword matches."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.measures import percent
from fundmood.functions.taxonomy import BROAD, MARKET, Taxonomy

# Each keyword is replaced with an uppercase marker, which cannot occur in lowercased text, so one
# compiled regex works for all keywords. Java lookbehind uses whole code points only if the pattern
# contains a character above U+FFFF, hence the letter U+10400.
_KEYWORD_MARKER = "X"
_WHOLE_WORD_MARKER_PATTERN = rf"{_KEYWORD_MARKER}(?<![\p{{L}}\p{{N}}{chr(0x10400)}]{_KEYWORD_MARKER})(?![\p{{L}}\p{{N}}])"


def tag_article_sector(df: DataFrame, taxonomy: Taxonomy = BROAD) -> DataFrame:
    """Set ``sector`` from keywords in the title and description, as done during ingestion."""
    return df.withColumn("sector", taxonomy.sector())


def tag_title_sector(df: DataFrame, taxonomy: Taxonomy = MARKET) -> DataFrame:
    """Set ``sector`` from keywords in the title, as done during scoring."""
    return df.withColumn("sector", taxonomy.sector())


def taxonomy_crosstab(headlines: DataFrame) -> DataFrame:
    """Cross-tabulate headlines by broad and market sector, with shares within each broad sector."""
    sector_pairs = headlines.select(
        BROAD.sector().alias("article_sector"), MARKET.sector().alias("title_sector")
    )
    counts = sector_pairs.groupBy(*sector_pairs.columns).agg(
        F.count("*").alias("headline_count")
    )
    sector_total = F.sum("headline_count").over(Window.partitionBy("article_sector"))
    return counts.withColumn(
        "share_pct", percent(F.col("headline_count"), sector_total)
    )


def keyword_audit(
    headlines: DataFrame, taxonomies: Sequence[Taxonomy] = (BROAD, MARKET)
) -> DataFrame:
    """Count each keyword's matching rows, whole-word matches, and matches tagged with its sector.

    Many matches with few whole-word matches indicate false positives, such as "ai" in "raises".
    """
    return reduce(
        DataFrame.unionByName,
        (_audit_taxonomy(headlines, taxonomy) for taxonomy in taxonomies),
    )


def _audit_taxonomy(headlines: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    keyword_entries = [
        {"sector": sector, "keyword": keyword}
        for sector, keywords in taxonomy.keywords.items()
        for keyword in dict.fromkeys(keywords)
    ]
    keyword_array = F.from_json(
        F.lit(json.dumps(keyword_entries)),
        "array<struct<sector: string, keyword: string>>",
    )
    matches = (
        headlines.select(taxonomy.text().alias("text"))
        .withColumn(
            "hits",
            F.filter(keyword_array, lambda e: F.col("text").contains(e["keyword"])),
        )
        .withColumn("winner", F.get("hits", 0)["sector"])
        .select("text", "winner", F.inline_outer("hits"))
    )
    marked_text = F.replace("text", "keyword", F.lit(_KEYWORD_MARKER))
    counts = matches.groupBy("sector", "keyword").agg(
        F.count("*").alias("hit_count"),
        F.count_if(marked_text.rlike(_WHOLE_WORD_MARKER_PATTERN)).alias(
            "whole_word_count"
        ),
        F.count_if(F.col("winner") == F.col("sector")).alias("won_count"),
    )
    keywords = headlines.sparkSession.range(1, numPartitions=1).select(
        F.inline(keyword_array)
    )
    keyword_stats = keywords.join(counts, ["sector", "keyword"], "left").fillna(0)
    return keyword_stats.select(F.lit(taxonomy.name).alias("taxonomy"), "*")
