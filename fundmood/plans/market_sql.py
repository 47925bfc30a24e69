"""DuckDB reference SQL for the queries that join funding and news data."""

from fundmood.plans.funding_sql import (
    COUNTRY_ROLLUP,
    FUNDING_KPIS,
    SECTOR_ROLLUP,
    SELECT_SECTORS,
    TOP_FUNDED_SECTOR,
    VALID_FUNDING,
)
from fundmood.plans.news_sql import ANNOUNCED_ROUNDS, INGESTED
from fundmood.plans.sentiment_sql import AVG_SCORE, SCORED_HEADLINES, SENTIMENT_INDEX
from fundmood.plans.shared_sql import (
    COUNTS,
    ISI_SCORE,
    NET_INDEX,
    WHITESPACE_CHARS,
    pearson,
    words,
)
from fundmood.plans.stored_sql import MERGED_FUNDING
from fundmood.schemas import AMOUNT_COLUMNS

KEYED_FUNDING = f"""(
    SELECT *, array_to_string({words("name")}, ' ') AS name_key FROM startup_funding
)"""

TITLE_MENTIONS = f"""(
    SELECT DISTINCT title, name_key
    FROM (
        SELECT title, ' ' || array_to_string(terms, ' ') || ' ' AS spaced, unnest(terms) AS term
        FROM (SELECT DISTINCT title, {words("title")} AS terms FROM headlines)
    )
    JOIN (SELECT DISTINCT name_key FROM {KEYED_FUNDING}) ON term = split_part(name_key, ' ', 1)
    WHERE contains(spaced, ' ' || name_key || ' ')
)"""

MENTIONING_HEADLINES = f"(FROM {SCORED_HEADLINES} JOIN {TITLE_MENTIONS} USING (title))"

_DIVERGENCE = """
    index_rank - funding_rank AS divergence, index_rank > 0.5 AND funding_rank < 0.5 AS emerging
"""

_MAPPED = f"""(
    SELECT * REPLACE (funding_sector AS sector)
    FROM {SCORED_HEADLINES} JOIN sector_crosswalk ON sector = news_sector
)"""

MARKET_SNAPSHOT_FIGURES = f"""
SELECT total_startups, sector_count, total_funding, avg_deal,
    (SELECT sector FROM ({TOP_FUNDED_SECTOR})) AS top_sector, total_headlines, isi_score,
    isi_label, tone
FROM (FROM ({FUNDING_KPIS}) WHERE selection = 'default') POSITIONAL JOIN ({SENTIMENT_INDEX})
"""

KPI_CARDS = f"""
SELECT unnest([1, 2, 3, 4, 5]) AS card_no,
    unnest([
        'Total Startups', 'Total Funding', 'Avg Deal Size', 'ISI Score', 'Headlines Processed'
    ]) AS card_label,
    unnest([startups, capital, deal, isi_score, total_headlines]::DOUBLE[]) AS amount,
    unnest([
        printf('%,d', startups), printf('$%.1fB', capital / 1e9), printf('$%.1fM', deal / 1e6),
        printf('%+.1f%%  %s', isi_score, isi_label), printf('%,d', total_headlines)
    ]) AS card_text
FROM (
    SELECT coalesce(sum(startup_count), 0)::BIGINT AS startups,
        coalesce(sum(total_funding), 0) AS capital,
        coalesce(capital / nullif(startups, 0), 0) AS deal
    FROM ({SELECT_SECTORS})
)
POSITIONAL JOIN ({SENTIMENT_INDEX})
"""

_VIEW_COLUMNS = {
    "startup_funding": {
        **dict.fromkeys(("name", "sector", "country_code"), "string"),
        "founded_year": "int",
        **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    },
    "news_sentiment": {
        **dict.fromkeys(
            ("title", "sentiment_label", "sector", "ingested_at"), "string"
        ),
        "sentiment_score": "float",
    },
}

VIEW_DESCRIPTIONS = f"WITH news_sentiment AS {SCORED_HEADLINES}" + " UNION ALL ".join(
    f"""
    SELECT '{view}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
        count(*) AS row_count, count({name}) AS filled_count
    FROM {view}
    """
    for view, columns in _VIEW_COLUMNS.items()
    for name, data_type in columns.items()
)

FUNDING_VS_SENTIMENT = f"""
SELECT sector, startup_count, total_funding, coalesce(headline_count, 0) AS headline_count,
    avg_score, isi_score
FROM ({SECTOR_ROLLUP}) LEFT JOIN (
    SELECT sector, {COUNTS}, {AVG_SCORE} AS avg_score, {ISI_SCORE} AS isi_score
    FROM {_MAPPED} GROUP BY sector
) USING (sector)
"""

MARKET_DIVERGENCE = f"""
SELECT sector, total_funding, headline_count, isi_score,
    percent_rank() OVER (ORDER BY isi_score) AS index_rank,
    percent_rank() OVER (ORDER BY total_funding) AS funding_rank, {_DIVERGENCE}
FROM ({FUNDING_VS_SENTIMENT}) WHERE headline_count > 0
"""

WEEKLY_DIVERGENCE = f"""
WITH ranked AS (
    SELECT *, percent_rank() OVER (PARTITION BY week_start ORDER BY isi_score) AS index_rank,
        percent_rank() OVER (PARTITION BY week_start ORDER BY total_funding) AS funding_rank,
        {_DIVERGENCE}
    FROM (SELECT sector, total_funding FROM ({SECTOR_ROLLUP})) JOIN (
        SELECT week_start, sector, {COUNTS}, {ISI_SCORE} AS isi_score
        FROM {_MAPPED} WHERE week_start NOTNULL GROUP BY week_start, sector
    ) USING (sector)
),
runs AS (
    SELECT *, week_start
        - 7 * (row_number() OVER (PARTITION BY sector, emerging ORDER BY week_start))::INT AS run
    FROM ranked
)
SELECT week_start, sector, headline_count, isi_score, divergence, emerging,
    (sum(emerging::INT) OVER (PARTITION BY sector, emerging, run ORDER BY week_start))::INT
        AS emerging_weeks
FROM runs
"""

FRESH_CAPITAL_BY_SECTOR = rf"""
WITH funded AS (FROM {KEYED_FUNDING} SEMI JOIN ({VALID_FUNDING}) USING (record_id)),
startups AS (
    SELECT DISTINCT ON (name_key) name_key, sector FROM funded WHERE name_key != ''
    ORDER BY funding_total_usd DESC, sector DESC
),
announced AS (
    SELECT title, amount_usd, stage,
        regexp_replace(title, '(?is)(raises|secures|closes)[{WHITESPACE_CHARS}]+\$\d.*', '') AS subject,
        ' ' || array_to_string({words("subject")}, ' ') || ' ' AS spaced
    FROM ({ANNOUNCED_ROUNDS})
),
deals AS (
    SELECT DISTINCT name_key, sector, amount_usd, stage
    FROM announced JOIN startups ON contains(spaced, ' ' || name_key || ' ')
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY length(name_key) DESC, name_key DESC) = 1
),
totals AS (
    SELECT sector, past_funding, count(name_key) AS deal_count,
        coalesce(sum(amount_usd), 0) AS fresh_funding
    FROM (SELECT sector, sum(funding_total_usd) AS past_funding FROM funded GROUP BY sector)
    LEFT JOIN deals USING (sector) GROUP BY sector, past_funding
)
SELECT *, 100 * past_funding / sum(past_funding) OVER () AS past_share_pct,
    100 * fresh_funding / nullif(sum(fresh_funding) OVER (), 0) AS fresh_share_pct
FROM totals
"""

STARTUP_MENTIONS = f"""
SELECT *, {NET_INDEX} AS net_index
FROM (
    SELECT name_key, count(*) AS record_count, max(funding_total_usd) AS funding
    FROM {KEYED_FUNDING} GROUP BY name_key
)
JOIN (SELECT name_key, {COUNTS} FROM {MENTIONING_HEADLINES} GROUP BY name_key) USING (name_key)
"""

EMERGING_STARTUPS = f"""
SELECT name_key, funding, headline_count, net_index,
    percent_rank() OVER (ORDER BY net_index) AS index_rank,
    percent_rank() OVER (ORDER BY funding) AS funding_rank, {_DIVERGENCE}
FROM ({STARTUP_MENTIONS}) WHERE headline_count >= 5 AND funding > 0
"""

COUNTRY_SENTIMENT = f"""
WITH places AS (
    SELECT DISTINCT title, country_code FROM {TITLE_MENTIONS} JOIN {KEYED_FUNDING} USING (name_key)
),
news AS (
    SELECT country_code, {COUNTS}, {NET_INDEX} AS net_index
    FROM {SCORED_HEADLINES} JOIN places USING (title) GROUP BY country_code
)
SELECT country_code, total_funding, coalesce(headline_count, 0) AS headline_count, net_index
FROM ({COUNTRY_ROLLUP}) LEFT JOIN news USING (country_code)
"""

FUNDING_SENTIMENT_CORRELATION = f"""
WITH points AS (
    SELECT sector, name_key, net_index, headline_count, max(funding_total_usd) AS raised
    FROM {KEYED_FUNDING} JOIN ({STARTUP_MENTIONS}) USING (name_key)
    WHERE sector NOTNULL AND funding_total_usd > 0 GROUP BY ALL
),
ranked AS (
    SELECT *, (rank() OVER money + count(*) OVER money) / 2 AS money_rank,
        (rank() OVER news + count(*) OVER news) / 2 AS news_rank
    FROM points WINDOW money AS (PARTITION BY sector ORDER BY raised),
        news AS (PARTITION BY sector ORDER BY headline_count)
)
SELECT sector, count(*) AS startup_count, {pearson("log10(raised)", "net_index")} AS sentiment_corr,
    {pearson("money_rank", "news_rank")} AS coverage_corr
FROM ranked GROUP BY sector
"""


def _as_of_sql(cutoff_day: str, statement: str) -> str:
    """Wrap ``statement`` to query funding and headlines as of the start of ``cutoff_day``."""
    return f"""(
        WITH funding_lines AS (FROM main.funding_lines WHERE delivered_at::TIMESTAMP < {cutoff_day}),
        merged AS ({MERGED_FUNDING}),
        headlines AS (FROM main.headlines WHERE {INGESTED} < {cutoff_day})
        FROM (WITH startup_funding AS (FROM merged) FROM ({statement}))
    )"""


_FUNDING_BY_NAME = f"""
SELECT name_key, max(funding_total_usd) AS funding FROM {KEYED_FUNDING} WHERE name_key != ''
GROUP BY name_key
"""

EMERGING_SIGNAL_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT {cutoff_day} AS cutoff_day,
        CASE WHEN emerging THEN 'emerging' WHEN NOT emerging THEN 'covered' ELSE 'quiet' END
            AS signal,
        count(*) AS startup_count,
        count(*) FILTER (later.funding > known.funding) AS raised_count,
        sum(greatest(later.funding - known.funding, 0)) AS raised_usd,
        100 * raised_count / startup_count AS raised_pct
    FROM {_as_of_sql(cutoff_day, _FUNDING_BY_NAME)} AS known
    LEFT JOIN {_as_of_sql(f"{cutoff_day} + 28", _FUNDING_BY_NAME)} AS later USING (name_key)
    LEFT JOIN {_as_of_sql(cutoff_day, EMERGING_STARTUPS)} USING (name_key)
    WHERE known.funding > 0 GROUP BY signal
    """
    for cutoff_day in ("DATE '2024-02-01'", "DATE '2024-03-01'", "DATE '2024-04-01'")
)
