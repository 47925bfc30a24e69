"""DuckDB expressions shared by the reference SQL queries."""

from __future__ import annotations

import string

from fundmood.functions.taxonomy import Taxonomy

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"

COUNTS = """
    count(*) AS headline_count,
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count
"""
NET_INDEX = (
    "100 * (positive_count - negative_count)::DOUBLE / nullif(headline_count, 0)"
)
ISI_SCORE = """
    coalesce(round_even(
        (positive_count - negative_count)::DOUBLE / nullif(headline_count, 0) * 100 * 100, 0
    ) / 100, 0) + 0
"""
ISI_LABEL = "if(isi_score > 5, 'Bullish', if(isi_score < -5, 'Bearish', 'Neutral'))"


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB's built-in misses dotted I and final sigma."""
    final_sigma = rf"regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def words(text: str) -> str:
    return rf"regexp_extract_all({lower(text)}, '[\pL\pN]+')"


def parse_utc_timestamp(text: str) -> str:
    """Build SQL that parses an ISO-8601 timestamp with a zone offset to UTC, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    parsed = f"timezone('UTC', try_cast({text} AS TIMESTAMPTZ))"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END)"


def round_half_up(value: str, scale: int) -> str:
    """Build SQL that rounds a double half up via its decimal string, so 1.005 becomes 1.01."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 18), {scale})::DOUBLE"


def pearson(x: str, y: str) -> str:
    is_defined = f"count(*) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y})"
    return f"CASE WHEN {is_defined} THEN corr({x}, {y}) END"


def searched_text(taxonomy: Taxonomy) -> str:
    return lower(
        " || ' ' || ".join(f"coalesce({name}, '')" for name in taxonomy.fields)
    )


def sector(taxonomy: Taxonomy) -> str:
    when_clauses = (
        f"WHEN regexp_matches({searched_text(taxonomy)}, '{'|'.join(keywords)}') THEN '{name}'"
        for name, keywords in taxonomy.keywords.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE '{taxonomy.fallback}' END"


def scored(relation: str, lexicon: str = "sentiment_lexicon") -> str:
    """Build SQL that scores and labels each ``title`` using window functions over its tokens."""
    punctuation = string.punctuation.replace("'", "''")
    modifier_exprs = [f"""CASE kind{n}
            WHEN 'booster' THEN v{n - 1} + sign(v{n - 1}) * 0.293 * {weight}
            WHEN 'dampener' THEN v{n - 1} - sign(v{n - 1}) * 0.293 * {weight}
            WHEN 'negator' THEN v{n - 1} * -0.74
            ELSE v{n - 1} END AS v{n}""" for n, weight in ((1, 1), (2, 0.95), (3, 0.9))]
    return rf"""(
    WITH input AS (FROM {relation}),
    pieces AS (
        SELECT title, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT DISTINCT title, regexp_extract_all(title, '[^{WHITESPACE_CHARS}]+') AS parts FROM input)
    ),
    tokens AS (
        SELECT title, place, trim(piece, '{punctuation}') AS core,
            if(length(core) < 3, piece, core) AS spelling, {lower("spelling")} AS token,
            regexp_matches(spelling, '\p{{Lu}}')
                AND NOT regexp_matches(spelling, '\p{{Ll}}') AS loud
        FROM pieces
    ),
    context AS (
        SELECT title, place, kind, valence, loud AND NOT bool_and(loud) OVER whole AS stressed,
            min(place) FILTER (token = 'but') OVER whole AS turn,
            lag(kind, 1) OVER back AS kind1, lag(kind, 2) OVER back AS kind2,
            lag(kind, 3) OVER back AS kind3
        FROM tokens LEFT JOIN {lexicon} USING (token)
        WINDOW whole AS (PARTITION BY title), back AS (PARTITION BY title ORDER BY place)
    ),
    valued AS (
        SELECT title, valence + sign(valence) * if(stressed, 0.733, 0) AS v0, {", ".join(modifier_exprs)},
            v3 * if(place < turn, 0.5, if(place > turn, 1.5, 1)) AS v4
        FROM context WHERE kind = 'word'
    ),
    sums AS (
        SELECT title, round(sum(v4), 9) AS plain,
            len(string_split(title, '!')) - 1 AS cries, len(string_split(title, '?')) - 1 AS asks,
            plain + sign(plain) * (
                0.292 * least(cries, 4) + if(asks > 3, 0.96, if(asks > 1, 0.18 * asks, 0))
            ) AS s
        FROM valued GROUP BY title
    ),
    scores AS (SELECT title, round(s / sqrt(s * s + 15), 4) AS score FROM sums)
    SELECT input.*, (coalesce(score, 0) + 0)::FLOAT AS sentiment_score,
        if(score >= 0.05, 'positive', if(score <= -0.05, 'negative', 'neutral')) AS sentiment_label
    FROM input LEFT JOIN scores ON input.title = scores.title
)"""
