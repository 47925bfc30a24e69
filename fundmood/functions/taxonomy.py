"""Keyword taxonomies, each compiled into one ordered CASE expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmood.functions.sql_text import contains_any, quote_identifier, quote_literal


@dataclass(frozen=True)
class Taxonomy:
    """A mapping of sectors, in order of precedence, to their lowercase keywords.

    Keywords match as substrings, even inside words, regardless of their position in the text.
    """

    name: str
    fields: Sequence[str]
    fallback: str
    keywords: Mapping[str, Sequence[str]]

    def text(self) -> Column:
        """Return the text to search: the fields joined by single spaces and lowercased."""
        return F.expr(self._text_sql())

    def sector(self) -> Column:
        """Return the first sector with a matching keyword, or the fallback if none matches."""
        cases = (
            f"WHEN {contains_any(self._text_sql(), keywords)} THEN {quote_literal(sector)}"
            for sector, keywords in self.deciding_keywords().items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE {quote_literal(self.fallback)} END")

    def deciding_keywords(self) -> dict[str, list[str]]:
        """Return each sector's keywords with redundant ones pruned.

        A keyword is redundant if it contains another from the same or an earlier sector. For
        example, any text containing "fintech" already matches "tech".
        """
        pruned, seen = {}, set()
        for sector, keywords in self.keywords.items():
            pruned[sector] = [
                keyword
                for keyword in dict.fromkeys(keywords)
                if not any(
                    other in keyword for other in seen | (set(keywords) - {keyword})
                )
            ]
            seen.update(keywords)
        return pruned

    def _text_sql(self) -> str:
        fields = (f"coalesce({quote_identifier(name)}, '')" for name in self.fields)
        return "lower(" + " || ' ' || ".join(fields) + ")"


# The seven broad sectors assigned during ingestion, and their keywords.
BROAD = Taxonomy(
    name="broad",
    fields=("title", "description"),
    fallback="Other",
    keywords={
        "Technology": (
            "tech",
            "software",
            "ai",
            "artificial intelligence",
            "cloud",
            "cybersecurity",
            "semiconductor",
            "startup",
            "machine learning",
            "deep learning",
            "saas",
            "api",
        ),
        "Fintech": (
            "fintech",
            "payments",
            "banking",
            "crypto",
            "blockchain",
            "lending",
            "insurtech",
            "neobank",
            "defi",
            "bitcoin",
            "investment",
            "fund",
            "capital",
            "ipo",
        ),
        "Healthcare": (
            "health",
            "biotech",
            "pharma",
            "medical",
            "clinical",
            "drug",
            "hospital",
            "wellness",
            "medtech",
            "genomics",
        ),
        "Consumer & Retail": (
            "retail",
            "ecommerce",
            "consumer",
            "fashion",
            "food",
            "beverage",
            "marketplace",
            "d2c",
            "brand",
        ),
        "Education": (
            "edtech",
            "education",
            "learning",
            "university",
            "school",
            "training",
            "skills",
            "upskilling",
            "mooc",
        ),
        "CleanTech": (
            "cleantech",
            "climate",
            "solar",
            "renewable",
            "energy",
            "sustainability",
            "ev",
            "battery",
            "carbon",
            "green",
        ),
        "Media & Entertainment": (
            "media",
            "entertainment",
            "gaming",
            "streaming",
            "content",
            "music",
            "film",
            "podcast",
            "creator",
            "metaverse",
        ),
    },
)

# The eight market sectors assigned during scoring, and their keywords.
MARKET = Taxonomy(
    name="market",
    fields=("title",),
    fallback="other",
    keywords={
        "software": ("software", "app", "saas", "code", "developer", "platform"),
        "biotech": ("biotech", "genomics", "crispr", "therapeutics", "bio"),
        "mobile": ("mobile", "ios", "android", "smartphone", "app"),
        "web": ("web", "internet", "website", "online"),
        "cleantech": (
            "cleantech",
            "solar",
            "wind",
            "climate",
            "sustainability",
            "green tech",
        ),
        "ecommerce": ("ecommerce", "retail", "shop", "marketplace", "d2c"),
        "medical": ("medical", "healthcare", "healthtech", "hospital", "pharma"),
        "enterprise": ("enterprise", "b2b", "corporate", "cloud", "infrastructure"),
    },
)
