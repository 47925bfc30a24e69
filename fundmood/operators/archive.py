"""Search and pagination over the news service's article archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.measures import percent
from fundmood.functions.text import full_text, null_to_empty
from fundmood.functions.times import parse_iso_timestamp, refresh_slot, utc_day
from fundmood.operators.lookup import Lookup
from fundmood.operators.ranks import top_per_group
from fundmood.sources.scratch import checkpoint

# Default query parameters for news service requests.
SEARCH_TERMS = ("startup", "funding", "venture", "capital", "investor", "series")
LANGUAGE = "en"
PAGE_SIZE = 100


def search_articles(
    articles: DataFrame,
    terms: Sequence[str] = SEARCH_TERMS,
    language: str = LANGUAGE,
    match: str = "any",
) -> DataFrame:
    """Return distinct articles with ``any`` or ``all`` of the terms in the title or description."""
    source = null_to_empty("source.name").alias("source")
    matching = filter_matching_articles(articles, terms, language, match)
    return matching.select(
        "article_id", "title", source, "terms_matched", "matches_all"
    ).distinct()


def filter_matching_articles(
    articles: DataFrame,
    terms: Sequence[str] = SEARCH_TERMS,
    language: str = LANGUAGE,
    match: str = "any",
) -> DataFrame:
    """Return the full rows that match the search, adding ``terms_matched`` and ``matches_all``."""
    search_terms = sorted({term.lower() for term in terms})
    if not search_terms or match not in ("any", "all"):
        raise ValueError("give at least one term, and match 'any' or 'all' of them")
    match_count = sum(F.col("text").contains(term).cast("int") for term in search_terms)
    return (
        articles.filter(F.col("lang") == language)
        # explode() blocks pushdown of the filter below, which would lowercase the text per term.
        .withColumn(
            "text", F.explode(F.array(F.lower(full_text("title", "description"))))
        )
        .withColumn("terms_matched", match_count)
        .filter(F.col("terms_matched") >= (len(search_terms) if match == "all" else 1))
        .withColumn("matches_all", F.col("terms_matched") == len(search_terms))
        .drop("text")
    )


def simulate_fetch_pages(
    articles: DataFrame,
    terms: Sequence[str] = SEARCH_TERMS,
    language: str = LANGUAGE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest articles matching all terms for each fetch, in the API response schema.

    ``fetch_id`` is the negated Unix timestamp of the fetch, to avoid colliding with live fetch IDs.
    """
    fields = "article_id", "lang", "title", "description", "published_at", "url"
    matching = filter_matching_articles(articles, terms, language, match="all")
    matching = checkpoint(
        matching.select(*fields, F.col("source.name").alias("source")).distinct()
    )
    pages = get_latest_articles(matching, page_size, language).select(
        (-F.unix_seconds("fetch_time")).alias("fetch_id"),
        F.col("fetch_time").alias("fetched_at"),
        (F.col("page_rank") - 1).alias("pos"),
        "article_id",
    )
    return Lookup(pages, "article_id").join_onto(matching.drop("lang"), spread_by=None)


def get_latest_articles(
    articles: DataFrame, page_size: int = PAGE_SIZE, language: str = LANGUAGE
) -> DataFrame:
    """Return the page of latest articles for a fetch at the end of each three-hour slot.

    Only the latest ``page_size`` articles in a slot can appear on any page. These get global
    sequence numbers, so each page is a contiguous range that can be built with an equi-join.
    """
    dated = _with_first_fetch_time(articles, language)
    latest_first = [F.desc("published_time"), "article_id"]
    latest = checkpoint(
        top_per_group(dated, ["fetch_time"], latest_first, page_size, "slot_rank")
    )
    # This unpartitioned window has only one row per time slot, regardless of archive size.
    end_offset = F.sum("count").over(Window.orderBy("fetch_time")).alias("end")
    slot_offsets = latest.groupBy("fetch_time").count().select("fetch_time", end_offset)
    indexed = latest.join(slot_offsets, "fetch_time").select(
        (F.col("end") - F.col("slot_rank")).alias("serial"),
        "article_id",
        "published_time",
    )
    page_positions = slot_offsets.withColumn(
        "page_rank", F.explode(F.sequence(F.lit(1), F.lit(page_size)))
    ).withColumn("serial", F.col("end") - F.col("page_rank"))
    return page_positions.join(indexed, "serial").select(
        "fetch_time", "page_rank", "article_id", "published_time"
    )


def find_missed_articles(
    articles: DataFrame,
    page_sizes: Sequence[int] = (10, 50, PAGE_SIZE),
    language: str = LANGUAGE,
) -> DataFrame:
    """Count the articles missed due to page overflow, per fetch day and page size."""
    slot_counts = (
        _with_first_fetch_time(articles, language).groupBy("fetch_time").count()
    )
    overflow = F.greatest(F.col("count") - F.col("page_size"), F.lit(0))
    return (
        slot_counts.withColumn("page_size", F.explode(F.lit(list(page_sizes))))
        .groupBy(utc_day("fetch_time").alias("fetch_day"), "page_size")
        .agg(
            F.sum("count").alias("article_count"), F.sum(overflow).alias("missed_count")
        )
        .withColumn(
            "missed_pct", percent(F.col("missed_count"), F.col("article_count"))
        )
    )


def _with_first_fetch_time(articles: DataFrame, language: str) -> DataFrame:
    """Return distinct timestamped articles in ``language`` with their earliest ``fetch_time``."""
    return (
        articles.filter(F.col("lang") == language)
        .select(
            "article_id", parse_iso_timestamp("published_at").alias("published_time")
        )
        .dropna()
        .distinct()
        .withColumn("fetch_time", refresh_slot("published_time", slots_ahead=1))
    )
