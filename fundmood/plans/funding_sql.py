"""DuckDB reference implementations of the funding queries."""

from fundmood.plans.shared_sql import round_half_up, pearson, words

VALID_FUNDING = """
FROM startup_funding WHERE length(country_code) > 0 AND sector NOTNULL AND funding_total_usd > 0
"""

TREND_POPULATION = """
FROM startup_funding
WHERE founded_year BETWEEN 2000 AND 2015 AND sector != 'Other' AND funding_total_usd > 0
"""

FUNDING_BY_SECTOR_COUNTRY = rf"""
SELECT sector, country_code, count(DISTINCT name) AS startup_count,
    sum(funding_total_usd) AS total_funding,
    {round_half_up("total_funding / count(*)", 2)} AS avg_funding,
    sum(seed) AS total_seed, sum(COLUMNS('round_(.)')) AS "total_series_\1"
FROM ({VALID_FUNDING}) GROUP BY sector, country_code
"""

SECTOR_TRENDS = f"""
SELECT founded_year, sector, sum(funding_total_usd) AS total_funding
FROM ({TREND_POPULATION}) GROUP BY ALL
"""

_SELECTED = f"(FROM ({FUNDING_BY_SECTOR_COUNTRY}) WHERE sector != 'Other')"

SECTOR_OPTIONS = f"SELECT DISTINCT sector FROM {_SELECTED}"

TREND_SERIES = f"FROM ({SECTOR_TRENDS}) WHERE sector IN ({SECTOR_OPTIONS})"

FUNNEL_COUNTS = r"""
SELECT count(if(seed > 0, 1, NULL)) AS seed_count,
    count(if(COLUMNS('round_(.)') > 0, 1, NULL)) AS "series_\1_count"
FROM startup_funding
"""

FUNNEL_CONVERSION = f"""
SELECT stage_order, stage, stage_count,
    100 * stage_count::DOUBLE / nullif(seed_count, 0) AS percent_of_seed
FROM (
    SELECT seed_count, unnest([1, 2, 3, 4, 5]) AS stage_order,
        unnest(['Seed', 'Series A', 'Series B', 'Series C', 'Series D']) AS stage,
        unnest([*COLUMNS(*)]) AS stage_count
    FROM ({FUNNEL_COUNTS})
)
"""

FUNNEL_STAGES = f"SELECT stage_order, stage, stage_count FROM ({FUNNEL_CONVERSION})"

SELECT_SECTORS = f"""
FROM ({FUNDING_BY_SECTOR_COUNTRY}) WHERE sector IN ('Technology', 'Healthcare', 'CleanTech')
"""

SECTORS_BY_FUNDING = f"""
SELECT sector, sum(total_funding) AS total_funding FROM ({SELECT_SECTORS}) GROUP BY sector
"""

SECTOR_ROLLUP = f"""
SELECT *, (row_number() OVER (ORDER BY total_funding DESC, sector))::INT AS funding_rank
FROM (
    SELECT sector, sum(startup_count)::BIGINT AS startup_count,
        sum(total_funding) AS total_funding, avg(avg_funding) AS avg_funding
    FROM {_SELECTED} GROUP BY sector
)
"""

TOP_FUNDED_SECTOR = (
    f"SELECT sector, total_funding FROM ({SECTOR_ROLLUP}) WHERE funding_rank = 1"
)

COUNTRY_ROLLUP = f"""
SELECT country_code, sum(startup_count)::BIGINT AS startup_count,
    sum(total_funding) AS total_funding, log10(sum(total_funding)) AS log_funding
FROM {_SELECTED} GROUP BY country_code
"""

_SELECTION_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS selection, coalesce(sum(startup_count), 0)::BIGINT AS total_startups,
        count(DISTINCT sector) AS sector_count, coalesce(sum(total_funding), 0) AS total_funding
    FROM ({FUNDING_BY_SECTOR_COUNTRY}) WHERE sector {condition}
    """
    for name, condition in (
        ("default", "!= 'Other'"),
        ("health_climate", "IN ('Healthcare', 'CleanTech')"),
        ("aerospace", "= 'Aerospace'"),
    )
)

FUNDING_KPIS = f"""
SELECT *, coalesce(total_funding / nullif(total_startups, 0), 0) AS avg_deal,
    format('{{:,}}', total_startups) AS startups_text,
    printf('$%.1fB', {round_half_up("total_funding / 1e9", 1)}) AS funding_text,
    printf('$%.1fM', {round_half_up("avg_deal / 1e6", 1)}) AS deal_text
FROM ({_SELECTION_TOTALS})
"""

FUNDING_GROWTH = f"""
WITH trends AS ({SECTOR_TRENDS}),
filled AS (
    SELECT sector, founded_year::INT AS founded_year, coalesce(total_funding, 0) AS total_funding
    FROM (SELECT DISTINCT sector, unnest(range(2000, 2016)) AS founded_year FROM trends)
    LEFT JOIN trends USING (sector, founded_year)
)
SELECT *,
    100 * (total_funding - lag(total_funding) OVER so_far)
        / nullif(lag(total_funding) OVER so_far, 0) AS growth_pct,
    100 * total_funding / nullif(sum(total_funding) OVER (PARTITION BY founded_year), 0)
        AS share_pct,
    sum(total_funding) OVER so_far AS running_total
FROM filled WINDOW so_far AS (PARTITION BY sector ORDER BY founded_year)
"""

COHORT_PROGRESSION = """
SELECT sector, founded_year, from_stage, count(*) FILTER (here) AS reached_count,
    count(*) FILTER (here AND there) AS advanced_count,
    count(*) FILTER (there AND here IS NOT TRUE) AS skipped_count,
    100 * advanced_count::DOUBLE / nullif(reached_count, 0) AS conversion_pct
FROM (
    SELECT sector, founded_year,
        unnest(['Seed', 'Series A', 'Series B', 'Series C']) AS from_stage,
        unnest([seed, round_a, round_b, round_c]) > 0 AS here,
        unnest([round_a, round_b, round_c, round_d]) > 0 AS there
    FROM startup_funding WHERE sector NOTNULL AND founded_year BETWEEN 2000 AND 2015
)
GROUP BY sector, founded_year, from_stage
"""

FUNDING_SUBTOTALS = f"""
SELECT ['scy', 'sc', 'sy', 's', 'cy', 'c', 'y', 'all']
        [grouping(sector, country_code, founded_year) + 1] AS grain,
    sector, country_code, founded_year, count(*) AS record_count,
    count(DISTINCT name) AS startup_count, sum(funding_total_usd) AS total_funding
FROM ({VALID_FUNDING}) GROUP BY CUBE (sector, country_code, founded_year) HAVING count(*) > 0
"""

TOP_STARTUPS = f"""
SELECT sector, country_code,
    (row_number() OVER (peers ORDER BY funding DESC, name))::INT AS startup_rank, name, funding,
    100 * funding / sum(funding) OVER peers AS share_pct
FROM (
    SELECT sector, country_code, name, max(funding_total_usd) AS funding
    FROM ({VALID_FUNDING}) WHERE name NOTNULL GROUP BY ALL
)
WINDOW peers AS (PARTITION BY sector, country_code) QUALIFY startup_rank <= 10
"""

FUNDING_CONCENTRATION = f"""
SELECT sector, n AS record_count,
    max(amount) FILTER (place = (n + 1) // 2) AS median_funding,
    max(amount) FILTER (place = (9 * n + 9) // 10) AS p90_funding,
    100 * sum(amount) FILTER (place > n - (n + 99) // 100) / sum(amount) AS top_share_pct,
    sum((2 * place - n - 1) * amount) / (n * sum(amount)) AS gini
FROM (
    SELECT sector, funding_total_usd AS amount, count(*) OVER (PARTITION BY sector) AS n,
        row_number() OVER (PARTITION BY sector ORDER BY funding_total_usd) AS place
    FROM ({VALID_FUNDING})
)
GROUP BY sector, n
"""

_YEARLY_READINGS = """(
    SELECT country_code, series_name, year(month_start) AS founded_year, avg(reading) AS reading
    FROM (
        SELECT DISTINCT ON (country_code, series_name, month_start) *
        FROM macro_indicators WHERE reading NOTNULL ORDER BY released_at DESC
    )
    GROUP BY ALL
)"""

REAL_FUNDING_TRENDS = f"""
WITH levels AS (FROM {_YEARLY_READINGS} WHERE country_code = 'USA' AND series_name = 'cpi')
SELECT trends.*, reading AS price_level,
    total_funding * (SELECT reading FROM levels WHERE founded_year = 2015) / nullif(reading, 0)
        AS real_funding
FROM ({SECTOR_TRENDS}) AS trends LEFT JOIN levels ON trends.founded_year = levels.founded_year
"""

FUNDING_VS_INTEREST_RATE = f"""
SELECT country_code, count(*) AS year_count, avg(reading) AS mean_rate,
    {pearson("reading", "log10(capital)")} AS correlation
FROM (
    SELECT country_code, founded_year, sum(funding_total_usd) AS capital FROM startup_funding
    WHERE funding_total_usd > 0 AND founded_year BETWEEN 2000 AND 2015 GROUP BY ALL
)
JOIN {_YEARLY_READINGS} USING (country_code, founded_year)
WHERE series_name = 'interest_rate' GROUP BY country_code
"""

_FAULTS = {
    "no_name": "coalesce(name, '') = ''",
    "no_country": "coalesce(country_code, '') = ''",
    "no_sector": "sector ISNULL",
    "other_sector": "sector = 'Other'",
    "no_funding": "(funding_total_usd > 0) IS NOT TRUE",
    "year_outside": "(founded_year BETWEEN 2000 AND 2015) IS NOT TRUE",
    "negative_stage": "list_min(stages) < 0",
    "stages_exceed_total": (
        "funding_total_usd > 0 AND list_sum([x FOR x IN stages IF x > 0]) > funding_total_usd"
    ),
    "repeated_record": "copy_no > 1",
}

VALIDATE_FUNDING = """
WITH records AS (
    SELECT *, [seed, round_a, round_b, round_c, round_d] AS stages,
        row_number() OVER (
            PARTITION BY name, sector, country_code, founded_year, funding_total_usd, stages
        ) AS copy_no
    FROM startup_funding
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(*) FILTER ({failure_condition}) AS failed_rows,
        coalesce(sum(funding_total_usd) FILTER (({failure_condition}) AND funding_total_usd > 0), 0)
            AS failed_funding,
        count(*) AS total_rows
    FROM records
    """ for rule, failure_condition in _FAULTS.items()
)

# Compare all candidate pairs of similar length. DuckDB's levenshtein counts bytes, so substring
# comparisons check the character-level edit distance.
STARTUP_NAME_GROUPS = f"""
WITH RECURSIVE records AS (
    SELECT record_id, country_code,
        array_to_string([w FOR w IN {words("name")} IF w NOT IN ('inc', 'ltd')], ' ') AS plain
    FROM startup_funding
),
spellings AS (
    SELECT country_code, plain, min(record_id) AS node FROM records
    WHERE country_code != '' AND plain != '' GROUP BY ALL
),
ends AS (
    SELECT *, unnest([left(plain, 4), right(plain, 4)]) AS tip FROM spellings
    WHERE length(plain) >= 8
),
near AS (
    SELECT DISTINCT x.node AS a, y.node AS b FROM ends AS x JOIN ends AS y USING (country_code, tip)
    WHERE length(x.plain) - length(y.plain) IN (0, 1) AND levenshtein(x.plain, y.plain) <= 4
        AND list_bool_or([
            left(x.plain, i) = left(y.plain, i)
                AND substr(x.plain, i + 2) = right(y.plain, length(x.plain) - i - 1)
            FOR i IN range(length(x.plain))
        ])
),
links AS (FROM near UNION SELECT b, a FROM near),
reach AS (
    SELECT node, node AS other FROM spellings
    UNION SELECT node, b FROM reach JOIN links ON other = a
),
grouped AS (
    SELECT record_id, coalesce(min(other), record_id) AS group_id
    FROM records LEFT JOIN spellings USING (country_code, plain) LEFT JOIN reach USING (node)
    GROUP BY record_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""
