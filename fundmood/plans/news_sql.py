"""DuckDB reference SQL for the queries on responses, articles and headlines."""

from fundmood.functions.taxonomy import BROAD, MARKET, Taxonomy
from fundmood.plans.shared_sql import (
    WHITESPACE_CHARS,
    parse_utc_timestamp,
    lower,
    searched_text,
    sector,
    strip,
    words,
)

PUBLISHED = parse_utc_timestamp("published_at")
INGESTED = parse_utc_timestamp("ingested_at")
FETCH_TIME = "strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00')"
FILE_STAMP = "strftime(fetched_at, '%Y%m%d_%H%M%S')"

FETCHES = """(
    SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at,
        coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS readable,
        if(readable, json_extract(try_cast(body AS JSON), '$.articles[*]'), []) AS articles
    FROM (SELECT DISTINCT * FROM news_responses)
)"""

USABLE_HEADLINES = f"""(
    FROM (SELECT * REPLACE ({strip("title")} AS title) FROM headlines)
    WHERE title NOT IN ('', '[Removed]')
)"""

EXPLODE_ARTICLES = f"""
SELECT fetch_id, (place - 1)::INT AS pos, fetched_at, article ->> 'title' AS title,
    article ->> 'description' AS description, article ->> 'publishedAt' AS published_at,
    article ->> '$.source.name' AS source, article ->> 'url' AS url
FROM (
    SELECT fetch_id, fetched_at, unnest(articles) AS article,
        generate_subscripts(articles, 1) AS place
    FROM {FETCHES}
)
"""

NORMALIZE_ARTICLES = f"""
SELECT fetch_id, pos, fetched_at, coalesce({strip("title")}, '') AS title,
    coalesce(description, '') AS description, coalesce(published_at, '') AS published_at,
    coalesce(source, '') AS source, coalesce(url, '') AS url
FROM ({EXPLODE_ARTICLES})
"""

DROP_INVALID_TITLES = (
    f"FROM ({NORMALIZE_ARTICLES}) WHERE title NOT IN ('', '[Removed]')"
)

DEDUPE_TITLES = f"""
FROM ({DROP_INVALID_TITLES})
QUALIFY row_number() OVER (PARTITION BY fetch_id, title ORDER BY pos) = 1
"""

STAMP_FETCH_TIME = f"""
SELECT *, {FETCH_TIME} AS ingested_at, {FILE_STAMP} AS batch_ts FROM ({DEDUPE_TITLES})
"""

SEARCH_ARTICLES = f"""
SELECT DISTINCT article_id, title, coalesce(source.name, '') AS source,
    len([
        term FOR term IN ['startup', 'funding', 'venture', 'capital', 'investor', 'series']
        IF contains({searched_text(BROAD)}, term)
    ])::INT AS terms_matched,
    terms_matched = 6 AS matches_all
FROM news_articles WHERE lang = 'en' AND terms_matched > 0
"""

LATEST_ARTICLES = f"""
WITH dated AS (
    SELECT DISTINCT article_id, {PUBLISHED} AS published_time FROM news_articles WHERE lang = 'en'
),
fetches AS (
    SELECT DISTINCT time_bucket(INTERVAL 3 HOUR, published_time) + INTERVAL 3 HOUR AS fetch_time
    FROM dated
)
SELECT fetch_time,
    (row_number() OVER (PARTITION BY fetch_time ORDER BY published_time DESC, article_id))::INT
        AS page_rank,
    article_id, published_time
FROM fetches JOIN dated ON published_time < fetch_time QUALIFY page_rank <= 100
"""

MISSED_ARTICLES = f"""
WITH dated AS (
    SELECT DISTINCT article_id,
        time_bucket(INTERVAL 3 HOUR, {PUBLISHED}) + INTERVAL 3 HOUR AS fetch_time
    FROM news_articles WHERE lang = 'en' AND fetch_time NOTNULL
)
SELECT fetch_time::DATE AS fetch_day, page_size, count(*) AS article_count,
    count(*) FILTER (place > page_size) AS missed_count,
    100 * missed_count::DOUBLE / article_count AS missed_pct
FROM (
    SELECT fetch_time, row_number() OVER (PARTITION BY fetch_time) AS place,
        unnest([10, 50, 100]) AS page_size
    FROM dated
)
GROUP BY fetch_day, page_size
"""

DEDUPE_TITLES_GLOBAL = f"""
SELECT title, fetch_id, pos, ingested_at, source, url,
    count(*) OVER (PARTITION BY title) AS copy_count
FROM {USABLE_HEADLINES}
QUALIFY row_number() OVER (PARTITION BY title ORDER BY {INGESTED} NULLS LAST, fetch_id, pos) = 1
"""

TAG_ARTICLE_SECTOR = f"SELECT fetch_id, pos, {sector(BROAD)} AS sector FROM headlines"

TAG_TITLE_SECTOR = (
    f"SELECT fetch_id, pos, title, {sector(MARKET)} AS sector FROM headlines"
)

TAG_CUSTOM_SECTOR = f"""
WITH rules AS (
    SELECT priority, sector, {lower("keyword")} AS keyword FROM sector_keywords WHERE keyword != ''
),
matches AS (
    SELECT title, min(rules) AS winner, count(DISTINCT sector) AS sectors
    FROM (SELECT DISTINCT title, {lower("title")} AS lowered FROM headlines)
    JOIN rules ON contains(lowered, keyword) GROUP BY title
)
SELECT fetch_id, pos, coalesce(winner.sector, 'other') AS sector, winner.keyword AS keyword,
    coalesce(sectors, 0)::INT AS sectors_matched
FROM headlines LEFT JOIN matches USING (title)
"""

TAXONOMY_CROSSTAB = f"""
SELECT *, 100 * headline_count::DOUBLE / sum(headline_count) OVER (PARTITION BY article_sector)
    AS share_pct
FROM (
    SELECT {sector(BROAD)} AS article_sector, {sector(MARKET)} AS title_sector,
        count(*) AS headline_count
    FROM headlines GROUP BY ALL
)
"""


def _keyword_audit_sql(taxonomy: Taxonomy) -> str:
    keyword_structs = ", ".join(
        rf"""{{
            sector: '{sector_name}', keyword: '{keyword}',
            hit_count: count(if(contains(lowered, '{keyword}'), 1, NULL)),
            whole_word_count: count(if(
                contains(lowered, '{keyword}')
                    AND regexp_matches(lowered, '(^|[^\pL\pN]){keyword}([^\pL\pN]|$)'), 1, NULL
            )),
            won_count: count(if(contains(lowered, '{keyword}') AND tag = '{sector_name}', 1, NULL))
        }}"""
        for sector_name, keywords in taxonomy.keywords.items()
        for keyword in keywords
    )
    return f"""
    SELECT '{taxonomy.name}' AS taxonomy, unnest([{keyword_structs}], recursive := true)
    FROM (SELECT {searched_text(taxonomy)} AS lowered, {sector(taxonomy)} AS tag FROM headlines)
    """


KEYWORD_AUDIT = f"{_keyword_audit_sql(BROAD)} UNION ALL {_keyword_audit_sql(MARKET)}"

ANNOUNCED_ROUNDS = rf"""
WITH found AS (
    SELECT title, count(*) AS headline_count, {words("title")} AS terms,
        regexp_extract(
            {lower("title")},
            '(?:raises|secures|closes)[{WHITESPACE_CHARS}]+\$(\d+(?:,\d\d\d)*(?:\.\d+)?)[{WHITESPACE_CHARS}]*(\pL*)',
            ['digits', 'unit']
        ) AS hit
    FROM headlines GROUP BY title
)
SELECT title,
    (replace(hit.digits, ',', '')::DECIMAL(28, 9) * CASE
        WHEN hit.unit = 'k' THEN 1000
        WHEN hit.unit IN ('m', 'million') THEN 1000000
        WHEN hit.unit IN ('b', 'billion') THEN 1000000000
        ELSE 1 END)::DOUBLE AS amount_usd,
    list_any_value([
        CASE WHEN w = 'seed' THEN 'Seed'
            WHEN w = 'series' AND terms[i + 1] IN ('a', 'b', 'c', 'd')
            THEN 'Series ' || upper(terms[i + 1]) END
        FOR w, i IN terms
    ]) AS stage,
    {sector(MARKET)} AS sector, headline_count
FROM found WHERE hit.digits != ''
"""

TRENDING_TERMS = f"""
WITH counts AS (
    SELECT week_start, term, count(DISTINCT title) AS title_count
    FROM (
        SELECT date_trunc('week', {PUBLISHED})::DATE AS week_start, title,
            unnest({words("title")}) AS term
        FROM headlines
    )
    WHERE week_start NOTNULL GROUP BY ALL
),
grown AS (
    SELECT this.*, coalesce(earlier.title_count, 0) AS previous_count,
        (this.title_count + 1) / (previous_count + 1) AS growth
    FROM counts AS this LEFT JOIN counts AS earlier
        ON this.term = earlier.term AND this.week_start = earlier.week_start + 7
    WHERE this.title_count >= 5
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, title_count DESC, term))::INT
        AS term_rank,
    term, title_count, previous_count, growth
FROM grown QUALIFY term_rank <= 20
"""

STORY_GROUPS = f"""
WITH RECURSIVE usable AS {USABLE_HEADLINES},
seen AS (SELECT DISTINCT title, url FROM usable WHERE url != ''),
links AS (SELECT DISTINCT x.title AS a, y.title AS b FROM seen AS x JOIN seen AS y USING (url)),
reach AS (
    SELECT DISTINCT title, title AS other FROM usable
    UNION SELECT title, b FROM reach JOIN links ON other = a
),
members AS (SELECT title, min(other) AS story_title FROM reach GROUP BY title),
stories AS (
    SELECT story_title, count(DISTINCT title) AS title_count,
        count(DISTINCT nullif(url, '')) AS url_count, count(*) AS headline_count
    FROM usable JOIN members USING (title) GROUP BY story_title
)
FROM members JOIN stories USING (story_title)
"""

VALIDATE_HEADLINES = f"""
SELECT coalesce(source, '') AS source, count(*) AS headline_count,
    count(*) FILTER (title ISNULL OR {strip("title")} IN ('', '[Removed]')) AS bad_title,
    count(*) FILTER ({PUBLISHED} ISNULL) AS bad_time,
    count(*) FILTER ({PUBLISHED} > {INGESTED}) AS dated_ahead,
    count(*) FILTER (coalesce(url, '') = '') AS no_url,
    count(*) - count(DISTINCT (fetch_id, pos)) AS repeated_rows
FROM headlines GROUP BY 1
"""

FETCH_FRESHNESS = f"""
WITH articles AS (
    SELECT coalesce(source, '') AS source, url,
        (epoch_us(min({INGESTED})) - epoch_us(min({PUBLISHED}))) / 1e6 AS wait
    FROM headlines WHERE url != '' AND {PUBLISHED} NOTNULL AND {INGESTED} NOTNULL GROUP BY 1, 2
),
placed AS (
    SELECT source, wait, row_number() OVER (PARTITION BY source ORDER BY wait) AS place,
        count(*) OVER (PARTITION BY source) AS n
    FROM articles
)
SELECT source, n AS article_count, count(*) FILTER (wait > 10800) AS late_count,
    max(wait) FILTER (place = (n + 1) // 2) AS median_lag,
    max(wait) FILTER (place = (95 * n + 99) // 100) AS p95_lag, max(wait) AS max_lag
FROM placed GROUP BY source, n
"""

OUTLET_SCOOPS = f"""
WITH carried AS (
    SELECT title, coalesce(source, '') AS source, epoch_us(min({PUBLISHED})) AS published
    FROM {USABLE_HEADLINES} GROUP BY 1, 2 HAVING published NOTNULL
)
SELECT source, count(*) AS shared_titles, count(*) FILTER (delay = 0) AS first_count,
    avg(delay) AS mean_delay
FROM (
    SELECT source, (published - min(published) OVER (PARTITION BY title)) / 1e6 AS delay
    FROM carried QUALIFY count(*) OVER (PARTITION BY title) > 1
)
GROUP BY source
"""
