"""Queries on responses, articles and headlines that do not require sentiment scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmood.operators import (
    announcements,
    archive,
    articles,
    custom_sectors,
    grouping,
    outlets,
    quality,
    sectors,
    terms,
    titles,
)
from fundmood.plans.inputs import Inputs


def explode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw responses into one uncleaned row per article."""
    return articles.explode_articles(Inputs(spark, data_dir).fetches)


def normalize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim article titles and replace null fields with empty strings."""
    return articles.normalize_articles(explode_articles(spark, data_dir))


def drop_invalid_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out normalized articles whose title is empty or ``[Removed]``."""
    return articles.drop_invalid_titles(normalize_articles(spark, data_dir))


def dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid articles by title within each fetch, keeping the first."""
    return articles.dedupe_titles(drop_invalid_titles(spark, data_dir))


def stamp_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fetch time to deduplicated articles, formatted for landed rows and file names."""
    return articles.stamp_fetch_time(dedupe_titles(spark, data_dir))


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the archive for English articles on startup funding."""
    return archive.search_articles(Inputs(spark, data_dir).table("news_articles"))


def latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest articles for each simulated three-hourly fetch."""
    return archive.get_latest_articles(Inputs(spark, data_dir).table("news_articles"))


def missed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles missed per day by single-page fetches, for page sizes 10, 50 and 100."""
    return archive.find_missed_articles(Inputs(spark, data_dir).table("news_articles"))


def dedupe_titles_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate headlines by title across all fetches, keeping the earliest ingested row."""
    return titles.dedupe_titles_global(Inputs(spark, data_dir).headlines)


def tag_article_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each headline with a broad sector based on its title and description."""
    tagged_df = sectors.tag_article_sector(Inputs(spark, data_dir).texts)
    return tagged_df.select("fetch_id", "pos", "sector")


def tag_title_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each headline with a market sector based on its title."""
    tagged_df = sectors.tag_title_sector(Inputs(spark, data_dir).texts)
    return tagged_df.select("fetch_id", "pos", "title", "sector")


def tag_custom_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each headline with a sector from the user-defined taxonomy."""
    inputs = Inputs(spark, data_dir)
    headlines_df = inputs.texts.select("fetch_id", "pos", "title")
    return custom_sectors.tag_custom_sector(
        headlines_df, inputs.table("sector_keywords")
    ).drop("title")


def taxonomy_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the sectors assigned at ingestion and at scoring."""
    return sectors.taxonomy_crosstab(Inputs(spark, data_dir).texts)


def keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's substring matches, whole-word matches and matches in its own sector."""
    return sectors.keyword_audit(Inputs(spark, data_dir).texts)


def announced_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract announced funding rounds from headlines, with amount and stage."""
    return announcements.extract_announced_rounds(Inputs(spark, data_dir).headlines)


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 terms by week-over-week growth."""
    return terms.trending_terms(Inputs(spark, data_dir).headlines)


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group syndicated and revised titles into stories."""
    return grouping.story_groups(Inputs(spark, data_dir).headlines)


def validate_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in each outlet's landed headlines."""
    return quality.validate_headlines(Inputs(spark, data_dir).headlines)


def fetch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from publication to first fetch for each outlet."""
    return outlets.fetch_freshness(Inputs(spark, data_dir).headlines)


def outlet_scoops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each outlet was first to publish a syndicated title."""
    return outlets.outlet_scoops(Inputs(spark, data_dir).headlines)
