"""DuckDB SQL equivalents of the streaming outputs after all input has been processed."""

from fundmood.plans.market_sql import MENTIONING_HEADLINES
from fundmood.plans.sentiment_sql import (
    SCORED_HEADLINES,
    SENTIMENT_DISTRIBUTION,
    SENTIMENT_INDEX,
)
from fundmood.plans.shared_sql import COUNTS, ISI_SCORE, NET_INDEX, round_half_up, strip
from fundmood.plans.stored_sql import MERGED_FUNDING

PUBLISHED_SENTIMENT_INDEX = f"""
SELECT sentiment_label, headline_count, avg_score, total_headlines, isi_score, isi_label
FROM ({SENTIMENT_DISTRIBUTION}) JOIN ({SENTIMENT_INDEX}) ON true
"""

DEDUPED_TITLE_SCORES = f"""
FROM (
    SELECT DISTINCT {strip("title")} AS title, sentiment_score, sentiment_label, sector
    FROM {SCORED_HEADLINES}
)
WHERE title NOT IN ('', '[Removed]')
"""

SECTOR_WINDOWS = f"""
SELECT window_start, sector, {COUNTS}, {ISI_SCORE} AS isi_score
FROM (
    SELECT sector, sentiment_label,
        time_bucket(INTERVAL 3 HOUR, published) - to_hours(unnest(range(0, 24, 3))) AS window_start
    FROM {SCORED_HEADLINES} WHERE published NOTNULL
)
GROUP BY window_start, sector
"""

COVERAGE_BURSTS = f"""
WITH gaps AS (
    SELECT name_key, published, sentiment_label,
        published - lag(published) OVER (PARTITION BY name_key ORDER BY published) AS gap
    FROM {MENTIONING_HEADLINES} WHERE published NOTNULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 24 HOUR) OVER (PARTITION BY name_key ORDER BY published)
            AS burst
    FROM gaps
)
SELECT name_key, first_time, last_time, headline_count, {NET_INDEX} AS net_index
FROM (
    SELECT name_key, min(published) AS first_time, max(published) AS last_time, {COUNTS}
    FROM numbered GROUP BY name_key, burst
)
WHERE headline_count >= 3
"""

MERGED_FUNDING_ROLLUP = f"""
SELECT sector, country_code, count(DISTINCT name) AS startup_count,
    sum(funding_total_usd) AS total_funding, {round_half_up("total_funding / count(*)", 2)} AS avg_funding
FROM ({MERGED_FUNDING}) WHERE length(country_code) > 0 AND sector NOTNULL AND funding_total_usd > 0
GROUP BY sector, country_code
"""
