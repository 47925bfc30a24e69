"""Explicit schemas, which avoid the extra pass over text input that schema inference needs."""

# Funding stages in order, mapped to their amount columns.
STAGES = {
    "Seed": "seed",
    "Series A": "round_a",
    "Series B": "round_b",
    "Series C": "round_c",
    "Series D": "round_d",
}
STAGE_COLUMNS = tuple(STAGES.values())
AMOUNT_COLUMNS = ("funding_total_usd", *STAGE_COLUMNS)
FUNDING_COLUMNS = ("name", "sector", "country_code", "founded_year", *AMOUNT_COLUMNS)

# The fields of a landed headline object, in file order.
LANDED_FIELDS = (
    "title",
    "description",
    "sector",
    "published_at",
    "ingested_at",
    "source",
    "url",
)
LANDED_TYPES = {
    "fetch_id": "bigint",
    "pos": "int",
    **dict.fromkeys(LANDED_FIELDS, "string"),
}
HEADLINE_COLUMNS = tuple(name for name in LANDED_TYPES if name != "sector")

SCORED_COLUMNS = (
    "title",
    "sentiment_score",
    "sentiment_label",
    "sector",
    "ingested_at",
)

RESPONSE_FIELDS = (
    "articles: array<struct<title: string, description: string, publishedAt: string,"
    " url: string, source: struct<name: string>>>"
)

TABLES = {
    "headlines": (
        "fetch_id bigint, pos int, title string, description string, published_at string,"
        " ingested_at string, source string, url string"
    ),
    "news_responses": "fetch_id bigint, fetched_at timestamp, body string",
    "news_articles": (
        "article_id bigint, lang string, title string, description string, published_at string,"
        " source struct<name: string>, url string"
    ),
    "headline_ratings": (
        "rating_id bigint, title string, rated_label string, rated_sector string,"
        " rated_at timestamp"
    ),
    "startup_funding": (
        "record_id bigint, name string, sector string, country_code string, founded_year int,"
        " funding_total_usd double, seed double, round_a double, round_b double,"
        " round_c double, round_d double"
    ),
    "funding_lines": "delivery_id bigint, line_no int, delivered_at timestamp, csv_line string",
    "sentiment_lexicon": "token string, kind string, valence double",
    "lexicon_updates": "update_id bigint, token string, valence double",
    "sector_crosswalk": "news_sector string, funding_sector string",
    "sector_keywords": "keyword string, sector string, priority int",
    "macro_indicators": (
        "country_code string, series_name string, month_start date, reading double,"
        " released_at timestamp"
    ),
}
