"""DuckDB SQL equivalents of the datasets that the jobs persist."""

from fundmood.functions.taxonomy import BROAD
from fundmood.plans.funding_sql import (
    FUNDING_BY_SECTOR_COUNTRY,
    FUNNEL_CONVERSION,
    SECTOR_TRENDS,
)
from fundmood.plans.news_sql import (
    DEDUPE_TITLES,
    EXPLODE_ARTICLES,
    FETCH_TIME,
    FETCHES,
    FILE_STAMP,
    INGESTED,
    LATEST_ARTICLES,
    SEARCH_ARTICLES,
    USABLE_HEADLINES,
)
from fundmood.plans.sentiment_sql import (
    SENTIMENT_DISTRIBUTION,
    SENTIMENT_INDEX,
    TOTAL_HEADLINES,
)
from fundmood.plans.shared_sql import scored, sector, strip
from fundmood.schemas import AMOUNT_COLUMNS, FUNDING_COLUMNS

_RECORD = ", ".join(FUNDING_COLUMNS)
_VALUES = ", ".join(FUNDING_COLUMNS[1:])

INGESTED_HEADLINES = f"""
SELECT fetch_id, pos, title, description, {sector(BROAD)} AS sector, published_at,
    {FETCH_TIME} AS ingested_at, source, url
FROM ({DEDUPE_TITLES})
"""

BACKFILLED_HEADLINES = f"""
WITH matching AS (
    SELECT DISTINCT * FROM news_articles
    SEMI JOIN (FROM ({SEARCH_ARTICLES}) WHERE matches_all) USING (article_id)
),
pages AS (
    SELECT fetch_time AS fetched_at, page_rank - 1 AS pos, article_id, {strip("title")} AS title,
        coalesce(description, '') AS description, published_at,
        coalesce(source.name, '') AS source, coalesce(url, '') AS url
    FROM (WITH news_articles AS (FROM matching) FROM ({LATEST_ARTICLES}))
    JOIN matching USING (article_id)
)
SELECT DISTINCT ON (fetched_at, title) fetched_at AS fetch_time, pos, article_id, title,
    description, {sector(BROAD)} AS sector, published_at, {FETCH_TIME} AS ingested_at, source, url
FROM pages WHERE title NOT IN ('', '[Removed]') ORDER BY pos
"""

INGEST_SUMMARY_FIGURES = f"""
SELECT fetch_id, if(readable, 'ok', 'failed') AS status, len(articles) AS articles_fetched,
    coalesce(saved, 0) AS headlines_saved, {FETCH_TIME} AS ingestion_time,
    {FILE_STAMP} AS batch_ts
FROM {FETCHES}
LEFT JOIN (SELECT fetch_id, count(*) AS saved FROM ({DEDUPE_TITLES}) GROUP BY ALL) USING (fetch_id)
"""

HEADLINE_FILE_NAMES = f"""
SELECT fetch_id,
    'headlines_' || batch_ts
        || if(fetch_id = min(fetch_id) OVER (PARTITION BY batch_ts), '', '_' || fetch_id)
        || '.json' AS file_name,
    headlines_saved AS headline_count
FROM ({INGEST_SUMMARY_FIGURES}) WHERE status = 'ok'
"""

REJECTED_ARTICLES = f"""
SELECT fetch_id, -1 AS pos, 'unreadable_response' AS reason, NULL AS raw_title, NULL AS kept_pos
FROM {FETCHES} WHERE NOT readable
UNION ALL
SELECT sent.fetch_id, sent.pos,
    CASE coalesce({strip("sent.title")}, '')
        WHEN '' THEN 'empty_title' WHEN '[Removed]' THEN 'removed' ELSE 'repeated_title' END,
    sent.title, kept.pos
FROM ({EXPLODE_ARTICLES}) AS sent LEFT JOIN ({DEDUPE_TITLES}) AS kept
    ON sent.fetch_id = kept.fetch_id AND {strip("sent.title")} = kept.title
WHERE sent.pos IS DISTINCT FROM kept.pos
"""

_AMOUNTS = ", ".join(rf"""try_cast(
        regexp_extract(regexp_replace(fields[{field_index}], '[ ,$]', '', 'g'), '^-?\d+(\.\d+)?$')
        AS DOUBLE
    ) AS {name}""" for field_index, name in enumerate(AMOUNT_COLUMNS, start=5))

FUNDING_RECORDS = rf"""
WITH cut AS (
    SELECT DISTINCT *, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS parts
    FROM funding_lines WHERE line_no != 1
),
lines AS (
    SELECT *, [if(p[1] = '"', replace(p[2:-2], '""', '"'), p) FOR p IN parts] AS fields
    FROM cut WHERE len(parts) = 10 AND array_to_string(parts, ',') = csv_line
)
SELECT delivery_id, line_no, timezone('UTC', delivered_at) AS delivered_at,
    nullif(trim(fields[1], ' '), '') AS name, nullif(trim(fields[2], ' '), '') AS sector,
    nullif(trim(fields[3], ' '), '') AS country_code,
    try_cast(regexp_extract(trim(fields[4], ' '), '^(\d{{1,4}})(\.0)?$', 1) AS INT) AS founded_year,
    {_AMOUNTS}
FROM lines
"""

MERGED_FUNDING = f"""
WITH winners AS (
    SELECT DISTINCT ON (name) {_RECORD} FROM ({FUNDING_RECORDS}) WHERE name NOTNULL
    ORDER BY delivered_at DESC, delivery_id DESC, line_no DESC
)
SELECT {_RECORD}, 'kept' AS outcome FROM startup_funding ANTI JOIN winners USING (name)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN startup_funding USING (name)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN startup_funding USING (name)
"""

FUNDING_HISTORY = f"""
WITH records AS (
    SELECT DISTINCT ON (name, delivered_at) * FROM ({FUNDING_RECORDS}) WHERE name NOTNULL
    ORDER BY delivery_id DESC, line_no DESC
),
changes AS (
    FROM records
    QUALIFY row({_VALUES}) IS DISTINCT FROM
        lag(row({_VALUES})) OVER (PARTITION BY name ORDER BY delivered_at)
)
SELECT name, (row_number() OVER timeline)::INT AS version_no, delivered_at AS valid_from,
    lead(delivered_at) OVER timeline AS valid_to, {_VALUES}
FROM changes WINDOW timeline AS (PARTITION BY name ORDER BY delivered_at)
"""

FUNDING_AS_OF = f"""
WITH versions AS (
    FROM ({FUNDING_HISTORY}) WHERE country_code NOTNULL AND sector NOTNULL AND funding_total_usd > 0
),
days AS (SELECT DISTINCT sector, unnest([valid_from, valid_to])::DATE AS as_of_day FROM versions)
SELECT days.sector, as_of_day, count(name) AS startup_count,
    coalesce(sum(funding_total_usd), 0) AS total_funding
FROM days LEFT JOIN versions ON days.sector = versions.sector
    AND valid_from::DATE <= as_of_day AND coalesce(valid_to::DATE > as_of_day, true)
WHERE as_of_day NOTNULL GROUP BY ALL
"""

_TITLE_SIGHTINGS = f"""(
    SELECT title, min({INGESTED}) AS first_seen, max({INGESTED}) AS last_seen,
        count(DISTINCT (is_new, fetch_id)) AS fetch_count,
        if(bool_and(is_new), 'inserted', if(bool_or(is_new), 'updated', 'kept')) AS outcome
    FROM (
        SELECT title, fetch_id, ingested_at, false AS is_new FROM {USABLE_HEADLINES}
        UNION ALL SELECT title, fetch_id, ingested_at, true FROM ({INGESTED_HEADLINES})
    )
    GROUP BY title
)"""

MERGED_TITLE_HISTORY = f"""
SELECT title, first_seen, last_seen, fetch_count, sentiment_score, outcome
FROM {scored(_TITLE_SIGHTINGS)}
"""

_EDITED_LEXICON = """(
    FROM sentiment_lexicon WHERE token NOT IN (SELECT token FROM lexicon_updates)
    UNION ALL
    SELECT token, 'word', valence
    FROM (SELECT DISTINCT ON (token) * FROM lexicon_updates ORDER BY update_id DESC)
    WHERE valence NOTNULL
)"""
_TITLE_COUNTS = (
    "(SELECT title, count(*) AS headline_count FROM headlines GROUP BY title)"
)

SCORE_CHANGES = f"""
SELECT title, headline_count, was.sentiment_score AS old_score, now.sentiment_score AS new_score,
    was.sentiment_label AS old_label, now.sentiment_label AS new_label
FROM {scored(_TITLE_COUNTS)} AS was
JOIN {scored(_TITLE_COUNTS, _EDITED_LEXICON)} AS now USING (title, headline_count)
WHERE old_score != new_score
"""

ROLLUP_CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rollup_name, ({row_count_expr})::BIGINT AS row_count,
        coalesce(sum({control_column}), 0)::DOUBLE AS control_total
    FROM ({query})
    """
    for name, row_count_expr, control_column, query in (
        ("funding", "count(*)", "total_funding", FUNDING_BY_SECTOR_COUNTRY),
        ("trends", "count(*)", "total_funding", SECTOR_TRENDS),
        ("funnel", "1", "stage_count", FUNNEL_CONVERSION),
        ("sentiment", "count(*)", "headline_count", SENTIMENT_DISTRIBUTION),
        ("headlines", "1", "total", TOTAL_HEADLINES),
    )
)

_REPORTED = {
    "map": """
        SELECT country_code AS item, sum(startup_count) AS startup_count,
            sum(total_funding) AS total_funding, log10(sum(total_funding)) AS log_funding
        FROM chosen GROUP BY item
    """,
    "sectors": """
        SELECT sector AS item, sum(startup_count) AS startup_count,
            sum(total_funding) AS total_funding, avg(avg_funding) AS avg_funding
        FROM chosen GROUP BY item
    """,
    "trends": f"""
        SELECT sector || ':' || founded_year AS item, total_funding
        FROM ({SECTOR_TRENDS}) SEMI JOIN selection USING (sector)
    """,
    "funnel": f"SELECT stage AS item, stage_count, percent_of_seed FROM ({FUNNEL_CONVERSION})",
    "sentiment": f"SELECT * RENAME (sentiment_label AS item) FROM ({SENTIMENT_DISTRIBUTION})",
    "snapshot": f"""
        SELECT 'all' AS item, totals.*, total_headlines, isi_score,
            coalesce(total_funding / nullif(total_startups, 0), 0) AS avg_deal
        FROM totals POSITIONAL JOIN ({SENTIMENT_INDEX})
    """,
}

# Requires a ``selection`` table listing the sectors to include.
MEASURES_OF_SELECTION = f"""
WITH chosen AS (FROM ({FUNDING_BY_SECTOR_COUNTRY}) SEMI JOIN selection USING (sector)),
totals AS (
    SELECT coalesce(sum(startup_count), 0) AS total_startups,
        count(DISTINCT sector) AS sector_count, coalesce(sum(total_funding), 0) AS total_funding
    FROM chosen
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, item, measure, amount
    FROM (SELECT item, COLUMNS(* EXCLUDE (item))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (item))))
    """ for dataset, query in _REPORTED.items()
)

REPORT_MEASURES = f"""
WITH selection AS (SELECT unnest(['Technology', 'Healthcare', 'CleanTech']) AS sector)
FROM ({MEASURES_OF_SELECTION})
"""
