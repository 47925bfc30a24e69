"""DuckDB reference SQL for the sentiment queries."""

import string

from fundmood.functions.taxonomy import MARKET
from fundmood.plans.news_sql import INGESTED, PUBLISHED, TAG_TITLE_SECTOR
from fundmood.plans.shared_sql import (
    COUNTS,
    ISI_LABEL,
    ISI_SCORE,
    NET_INDEX,
    WHITESPACE_CHARS,
    round_half_up,
    lower,
    scored,
    sector,
    words,
)

AVG_SCORE = round_half_up("avg(sentiment_score)", 4)

SCORED_HEADLINES = f"""(
    SELECT *, {sector(MARKET)} AS sector, {PUBLISHED} AS published, published::DATE AS publish_day,
        date_trunc('week', published)::DATE AS week_start
    FROM {scored("headlines")}
)"""

_DAILY = f"""(
    SELECT sector, publish_day, {COUNTS} FROM {SCORED_HEADLINES}
    WHERE publish_day NOTNULL GROUP BY ALL
)"""

SCORE_SENTIMENT = (
    f"SELECT fetch_id, pos, title, sentiment_score FROM {SCORED_HEADLINES}"
)

LABEL_SENTIMENT = (
    f"SELECT fetch_id, pos, sentiment_score, sentiment_label FROM {SCORED_HEADLINES}"
)

TOTAL_HEADLINES = "SELECT count(*) AS total FROM headlines"

SENTIMENT_DISTRIBUTION = f"""
SELECT sentiment_label, count(*) AS headline_count, {AVG_SCORE} AS avg_score,
    100 * count(*)::DOUBLE / ({TOTAL_HEADLINES}) AS share_pct
FROM {SCORED_HEADLINES} GROUP BY sentiment_label
"""

SENTIMENT_INDEX = f"""
SELECT headline_count AS total_headlines, positive_count, negative_count,
    {ISI_SCORE} AS isi_score, {ISI_LABEL} AS isi_label,
    ['slightly negative', 'neutral', 'slightly positive'][sign(isi_score) + 2] AS tone
FROM (SELECT {COUNTS} FROM {SCORED_HEADLINES})
"""

_BREAKDOWN_CELLS = ", ".join(
    f"max({metric}) FILTER (sentiment_label = '{label}') AS {label}_{suffix}"
    for label in ("positive", "neutral", "negative")
    for metric, suffix in (("headline_count", "count"), ("avg_score", "avg"))
)

SENTIMENT_BREAKDOWN_FIGURES = (
    f"SELECT {_BREAKDOWN_CELLS} FROM ({SENTIMENT_DISTRIBUTION})"
)

SECTOR_SENTIMENT = f"""
SELECT sector, funding_sector, {COUNTS}, {AVG_SCORE} AS avg_score, {ISI_SCORE} AS isi_score,
    {ISI_LABEL} AS isi_label
FROM {SCORED_HEADLINES} LEFT JOIN sector_crosswalk ON sector = news_sector
GROUP BY sector, funding_sector
"""

INDEX_BY_REFRESH = f"""
WITH slots AS (
    SELECT time_bucket(INTERVAL 3 HOUR, {INGESTED}) AS window_start, {COUNTS}
    FROM {SCORED_HEADLINES} WHERE window_start NOTNULL GROUP BY ALL
),
running AS (
    SELECT window_start, headline_count AS new_headlines,
        (sum(COLUMNS('_count')) OVER (ORDER BY window_start))::BIGINT
    FROM slots
),
labelled AS (
    SELECT window_start, new_headlines, headline_count AS total_headlines,
        {ISI_SCORE} AS isi_score, {ISI_LABEL} AS isi_label
    FROM running
)
SELECT *, isi_label != lag(isi_label, 1, isi_label) OVER (ORDER BY window_start) AS label_changed
FROM labelled
"""

SECTOR_MOMENTUM = f"""
WITH daily AS {_DAILY},
pooled AS (
    SELECT this.sector, this.publish_day, (this.publish_day - other.publish_day) // 7 AS weeks_back,
        sum(other.headline_count)::BIGINT AS rows_pooled,
        100 * sum(other.positive_count - other.negative_count)::DOUBLE / rows_pooled AS net
    FROM daily AS this JOIN daily AS other
        ON this.sector = other.sector AND this.publish_day - other.publish_day BETWEEN 0 AND 13
    GROUP BY 1, 2, 3
)
SELECT sector, publish_day, headline_count, {NET_INDEX} AS net_index,
    week.rows_pooled AS week_count, week.net AS week_index, week.net - earlier.net AS momentum
FROM daily
JOIN (FROM pooled WHERE weeks_back = 0) AS week USING (sector, publish_day)
LEFT JOIN (FROM pooled WHERE weeks_back = 1) AS earlier USING (sector, publish_day)
"""

INDEX_REGIMES = f"""
WITH labelled AS (SELECT *, {ISI_SCORE} AS isi_score, {ISI_LABEL} AS isi_label FROM {_DAILY}),
starts AS (
    SELECT sector, publish_day AS first_day FROM labelled
    ANTI JOIN (SELECT sector, isi_label, publish_day + 1 AS publish_day FROM labelled)
        USING (sector, isi_label, publish_day)
)
SELECT labelled.sector, first_day, max(publish_day) AS last_day, isi_label,
    count(*)::INT AS day_count, sum(headline_count)::BIGINT AS headline_count
FROM labelled ASOF JOIN starts ON labelled.sector = starts.sector AND publish_day >= first_day
GROUP BY labelled.sector, first_day, isi_label
"""

COVERAGE_SPIKES = f"""
WITH daily AS {_DAILY},
baselines AS (
    SELECT sector, publish_day, count(volume) AS active_days,
        avg(coalesce(volume, 0)) AS baseline_mean, stddev_pop(coalesce(volume, 0)) AS deviation
    FROM (SELECT sector, publish_day, publish_day - unnest(range(1, 29))::INT AS past FROM daily)
    LEFT JOIN (SELECT sector, publish_day AS past, headline_count AS volume FROM daily)
        USING (sector, past)
    GROUP BY ALL
)
SELECT sector, publish_day, headline_count, baseline_mean,
    (headline_count - baseline_mean) / deviation AS z_score, {NET_INDEX} AS net_index
FROM daily JOIN baselines USING (sector, publish_day)
WHERE active_days >= 7 AND deviation > 0 AND round(z_score, 12) > 3
"""

INDEX_WITH_MACRO = f"""
WITH daily AS (
    SELECT publish_day, {COUNTS} FROM {SCORED_HEADLINES} WHERE publish_day NOTNULL GROUP BY ALL
),
known AS (
    SELECT DISTINCT ON (publish_day, series_name) publish_day, series_name, reading, month_start
    FROM daily JOIN macro_indicators ON timezone('UTC', released_at) < publish_day
    WHERE country_code = 'USA' AND reading NOTNULL ORDER BY month_start DESC, released_at DESC
)
SELECT publish_day, headline_count, {ISI_SCORE} AS isi_score, rates.reading AS interest_rate,
    rates.month_start AS rate_month, prices.reading AS cpi, prices.month_start AS cpi_month
FROM daily
LEFT JOIN (FROM known WHERE series_name = 'interest_rate') AS rates USING (publish_day)
LEFT JOIN (FROM known WHERE series_name = 'cpi') AS prices USING (publish_day)
"""

SOURCE_SENTIMENT = f"""
SELECT source, headline_count, title_count,
    100 * headline_count::DOUBLE / sum(headline_count) OVER () AS share_pct,
    {NET_INDEX} AS net_index,
    100 * (sum(positive_count - negative_count) OVER rest)::DOUBLE / sum(headline_count) OVER rest
        AS index_without
FROM (
    SELECT coalesce(source, '') AS source, {COUNTS}, count(DISTINCT title) AS title_count
    FROM {SCORED_HEADLINES} GROUP BY 1
)
WINDOW rest AS (
    ORDER BY source ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
"""

REPEAT_EFFECT_ON_INDEX = f"""
WITH all_rows AS (
    SELECT coalesce(source, '') AS source, coalesce(title, '') AS title, sector, sentiment_label
    FROM {SCORED_HEADLINES}
)
SELECT basis, coalesce(sector, 'all') AS sector, headline_count, {ISI_SCORE} AS isi_score,
    {ISI_LABEL} AS isi_label
FROM (
    SELECT 'rows' AS basis, sector, {COUNTS} FROM all_rows GROUP BY ROLLUP (sector)
    UNION ALL SELECT 'source_titles', sector, {COUNTS}
    FROM (SELECT DISTINCT * FROM all_rows) GROUP BY ROLLUP (sector)
    UNION ALL SELECT 'titles', sector, {COUNTS}
    FROM (SELECT DISTINCT * EXCLUDE (source) FROM all_rows) GROUP BY ROLLUP (sector)
)
"""

EXTREME_HEADLINES = f"""
SELECT week_start, sector, sentiment_label,
    (row_number() OVER (
        PARTITION BY week_start, sector, sentiment_label ORDER BY abs(sentiment_score) DESC, title
    ))::INT AS title_rank,
    title, sentiment_score, count(*) AS headline_count
FROM {SCORED_HEADLINES} WHERE week_start NOTNULL AND sentiment_label != 'neutral'
GROUP BY week_start, sector, sentiment_label, title, sentiment_score QUALIFY title_rank <= 5
"""

_PUNCTUATION = string.punctuation.replace("'", "''")

SENTIMENT_DRIVERS = f"""
WITH pieces AS (
    SELECT sector, unnest(regexp_extract_all(title, '[^{WHITESPACE_CHARS}]+')) AS piece
    FROM ({TAG_TITLE_SECTOR})
),
tokens AS (
    SELECT sector, trim(piece, '{_PUNCTUATION}') AS core,
        {lower("if(length(core) < 3, piece, core)")} AS token
    FROM pieces
),
weighed AS (
    SELECT sector, token, count(*) AS occurrences, round(count(*) * valence, 6) AS weight,
        if(weight > 0, 'positive', 'negative') AS direction
    FROM tokens JOIN sentiment_lexicon USING (token) WHERE kind = 'word'
    GROUP BY sector, token, valence HAVING weight != 0
)
SELECT sector, direction,
    (row_number() OVER (PARTITION BY sector, direction ORDER BY abs(weight) DESC, token))::INT
        AS driver_rank,
    token, occurrences, weight
FROM weighed QUALIFY driver_rank <= 10
"""

LEXICON_VS_RATINGS = f"""
WITH labels AS (SELECT unnest(['positive', 'neutral', 'negative'])),
cells AS (
    SELECT rated_label, sentiment_label, count(title) AS rating_count
    FROM labels AS a (rated_label) JOIN labels AS b (sentiment_label) ON true
    LEFT JOIN {scored("headline_ratings")} USING (rated_label, sentiment_label) GROUP BY ALL
)
SELECT *,
    rating_count / nullif(sum(rating_count) OVER (PARTITION BY rated_label), 0) AS share_of_rated,
    rating_count / nullif(sum(rating_count) OVER (PARTITION BY sentiment_label), 0)
        AS share_of_scored
FROM cells
"""

WORD_POLARITY = f"""
WITH judged AS (
    SELECT title, rated_label, count(*) FILTER (rated_label = 'positive') OVER () AS p,
        count(*) FILTER (rated_label = 'negative') OVER () AS n
    FROM headline_ratings WHERE title NOTNULL AND rated_label IN ('positive', 'negative')
)
SELECT term, count(*) FILTER (rated_label = 'positive') AS positive_count,
    count(*) FILTER (rated_label = 'negative') AS negative_count,
    ln((positive_count + 1) * (n + 2) / ((negative_count + 1) * (p + 2))) AS polarity,
    valence AS lexicon_valence
FROM (SELECT *, unnest(list_distinct({words("title")})) AS term FROM judged)
LEFT JOIN sentiment_lexicon ON term = token
GROUP BY term, p, n, valence HAVING count(*) >= 10
"""
