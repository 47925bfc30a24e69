"""DuckDB reference queries that compute exact results for validating the approximate queries."""

from fundmood.plans.funding_sql import VALID_FUNDING
from fundmood.plans.news_sql import TAG_TITLE_SECTOR
from fundmood.plans.sentiment_sql import SCORED_HEADLINES
from fundmood.plans.shared_sql import COUNTS, NET_INDEX, words

DISTINCT_STARTUPS = f"""
WITH valid AS ({VALID_FUNDING})
SELECT 'sector' AS grain, sector AS item, count(*) AS record_count, count(DISTINCT name) AS startups
FROM valid GROUP BY sector
UNION ALL SELECT 'country', country_code, count(*), count(DISTINCT name)
FROM valid GROUP BY country_code
UNION ALL SELECT 'selection', 'default', count(*), count(DISTINCT name)
FROM valid WHERE sector != 'Other'
"""

SORTED_STAGE_AMOUNTS = """
SELECT sector, stage, list(amount ORDER BY amount) AS amounts
FROM (
    SELECT sector, unnest(['Seed', 'Series A', 'Series B', 'Series C', 'Series D']) AS stage,
        unnest([seed, round_a, round_b, round_c, round_d]) AS amount
    FROM startup_funding WHERE sector NOTNULL
)
WHERE amount > 0 GROUP BY sector, stage
"""

DISTINCT_TITLES = f"""
SELECT DISTINCT sector, publish_day, count(*) OVER one_day AS headline_count,
    count(DISTINCT title) OVER one_day AS day_titles,
    count(DISTINCT title) OVER seven_days AS week_titles
FROM {SCORED_HEADLINES} WHERE title NOTNULL AND publish_day NOTNULL
WINDOW one_day AS (PARTITION BY sector, publish_day),
    seven_days AS (PARTITION BY sector ORDER BY publish_day RANGE INTERVAL 6 DAY PRECEDING)
"""

TERM_COUNTS = f"""
SELECT sector, term, sector_rows, count(*) AS term_rows
FROM (
    SELECT sector, count(*) OVER (PARTITION BY sector) AS sector_rows,
        unnest(list_distinct({words("title")})) AS term
    FROM ({TAG_TITLE_SECTOR})
)
GROUP BY ALL
"""

SECTOR_INDEXES = f"""
SELECT sector, headline_count, {NET_INDEX} AS net_index
FROM (SELECT sector, {COUNTS} FROM {SCORED_HEADLINES} GROUP BY sector)
"""
