"""Compare each named query that has a SQL equivalent with its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from fundmood.plans import (
    funding_sql,
    market_sql,
    news_sql,
    sentiment_sql,
    stored_sql,
    streams_sql,
)
from fundmood.plans.catalog import named_queries
from tests.support import assert_matches_sql

QUERIES = named_queries()

# Each SQL constant uses the uppercased query name unless it is mapped explicitly here.
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (funding_sql, news_sql, sentiment_sql, market_sql, stored_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "sentiment_breakdown": sentiment_sql.SENTIMENT_BREAKDOWN_FIGURES,
    "learn_word_polarity": sentiment_sql.WORD_POLARITY,
    "market_snapshot": market_sql.MARKET_SNAPSHOT_FIGURES,
    "register_views": market_sql.VIEW_DESCRIPTIONS,
    "ingest_headlines": stored_sql.INGESTED_HEADLINES,
    "backtest_emerging_signal": market_sql.EMERGING_SIGNAL_OUTCOMES,
    "backfill_headlines": stored_sql.BACKFILLED_HEADLINES,
    "write_headline_files": stored_sql.HEADLINE_FILE_NAMES,
    "ingest_summary": stored_sql.INGEST_SUMMARY_FIGURES,
    "load_funding_csv": stored_sql.FUNDING_RECORDS,
    "upsert_funding": stored_sql.MERGED_FUNDING,
    "merge_title_history": stored_sql.MERGED_TITLE_HISTORY,
    "rescore_after_lexicon_update": stored_sql.SCORE_CHANGES,
    "materialize_rollups": stored_sql.ROLLUP_CONTROL_TOTALS,
    "report_tables": stored_sql.REPORT_MEASURES,
    "stream_ingest": stored_sql.INGESTED_HEADLINES,
    "stream_sentiment_index": streams_sql.PUBLISHED_SENTIMENT_INDEX,
    "stream_sector_windows": streams_sql.SECTOR_WINDOWS,
    "stream_market_divergence": market_sql.MARKET_DIVERGENCE,
    "stream_dedupe_titles": streams_sql.DEDUPED_TITLE_SCORES,
    "stream_coverage_bursts": streams_sql.COVERAGE_BURSTS,
    "stream_funding_rollup": streams_sql.MERGED_FUNDING_ROLLUP,
}

# Display text, output paths and implementation-defined values are covered by other tests.
UNCHECKED_COLUMNS = {
    "sentiment_breakdown": ["positive_card", "neutral_card", "negative_card"],
    "market_snapshot": ["summary"],
    "ingest_summary": ["output_location"],
    "write_headline_files": ["payload"],
    "stream_dedupe_titles": ["fetch_id"],
}

FIXED_ROW_COUNT_QUERIES = [
    "funnel_conversion",
    "funding_kpis",
    "validate_funding",
    "sentiment_index",
    "sentiment_breakdown",
    "lexicon_vs_ratings",
    "repeat_effect_on_index",
    "keyword_audit",
    "market_snapshot",
    "kpi_cards",
    "report_tables",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql_on_edge_case_sample(result_of, awkward_dir, name):
    assert_matches_sql(
        result_of(name),
        awkward_dir,
        SQL_STATEMENTS[name],
        UNCHECKED_COLUMNS.get(name, ()),
    )


@pytest.mark.parametrize("name", FIXED_ROW_COUNT_QUERIES)
def test_report_returns_fixed_rows_on_empty_input(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert_matches_sql(
        result_df, empty_dir, SQL_STATEMENTS[name], UNCHECKED_COLUMNS.get(name, ())
    )
