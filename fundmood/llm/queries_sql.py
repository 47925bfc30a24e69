"""DuckDB SQL reference implementations of the corpus queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase


def _tokenize_sql(pattern: str) -> str:
    lowercase_text = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_text}, '{pattern}')"


def _ngrams_sql(table: str, key: str, length: int) -> str:
    """Build a subquery with the n-gram (``run``) of up to ``length`` words at each ``start`` position."""
    return f"""(
        SELECT {key}, n_words, start, list(word) OVER (
            PARTITION BY {key} ORDER BY start ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
        ) AS run
        FROM (
            SELECT {key}, len(words) AS n_words, unnest(words) AS word,
                generate_subscripts(words, 1) AS start
            FROM {table}
        )
    )"""


_PLAIN_WORDS = _tokenize_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED_WORDS = _tokenize_sql(r"[^\x20\x09-\x0D]+")

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (FROM {_ngrams_sql("items", "item_id", 10)} WHERE len(run) = least(n_words, 10)),
occurrences AS (
    SELECT doc_id, start, run[:unnest((SELECT list(DISTINCT len(run)) FROM windows))] AS run
    FROM {_ngrams_sql("texts", "doc_id", 10)}
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (
        SELECT doc_id, item_id, occurrences.start + unnest(range(len(run))) AS place
        FROM occurrences JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, listed NOTNULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles
    FROM (
        SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
        FROM {_ngrams_sql("texts", "doc_id", 5)} WHERE len(run) = least(n_words, 5)
    )
),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM shingles) USING (doc_id)
"""
