"""Tests for reruns, late-arriving files and failure recovery in the headline jobs."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest

from fundmood.jobs import compact, enrich, refresh, titles
from fundmood.operators.sentiment import enrich_headlines
from fundmood.sources.published import VersionedTable
from fundmood.sources.tables import read_sentiment, write_sentiment
from tests.support import (
    assert_same_rows,
    read_folder_contents,
    make_dataframe,
    headline,
    make_api_response,
    collect_rows,
    utc_datetime,
)

# Simulates a partially written file.
TRUNCATED_JSON = '[{"title": "go'


def write_landing_file(landing_dir, filename, *headline_titles):
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / filename).write_text(
        json.dumps([{"title": title} for title in headline_titles], indent=2)
    )


def test_enrich_overwrites_table_and_preserves_it_on_malformed_input(
    spark, lexicon, tmp_path
):
    landing_dir = tmp_path / "landing"
    scored_path = str(tmp_path / "scored")

    def run_job():
        return enrich.run_enrich(spark, str(landing_dir), lexicon, scored_path)

    landing_dir.mkdir()
    assert run_job() == 0
    write_landing_file(landing_dir, "a.json", "good", "good", None)
    assert (run_job(), run_job(), read_sentiment(spark, scored_path).count()) == (
        3,
        3,
        3,
    )
    assert all(
        ".snappy." in path for path in read_sentiment(spark, scored_path).inputFiles()
    )

    (landing_dir / "b.json").write_text(TRUNCATED_JSON)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        run_job()
    assert read_sentiment(spark, scored_path).count() == 3


def test_incremental_enrich_scores_late_files_without_reprocessing(
    spark, lexicon, tmp_path
):
    landing_dir = tmp_path / "landing"

    def run_job(day):
        run_time = utc_datetime(2024, 1, day)
        scored_path = str(tmp_path / "scored")
        scored_df = enrich.run_incremental_enrich(
            spark, str(landing_dir), lexicon, scored_path, run_time
        )
        return scored_df.select("title", "ingested_at")

    write_landing_file(landing_dir, "b.json", "first")
    run_job(1)
    write_landing_file(landing_dir, "a.json", "late")
    os.utime(landing_dir / "a.json", (1, 1))
    expected = [("first", "2024-01-01 00:00:00"), ("late", "2024-01-02 00:00:00")]
    assert_same_rows(run_job(2), expected)
    assert_same_rows(run_job(3), expected)


def test_lexicon_update_matches_full_rescore(spark, lexicon, tmp_path):
    run_time = utc_datetime(2024, 1, 1)
    scored_path = str(tmp_path / "scored")
    lexicon_path = str(tmp_path / "lexicon")
    headlines_df = make_dataframe(
        spark,
        "headlines",
        map(headline, ["not good", "not good", "bad", "novel", None]),
    )
    write_sentiment(enrich_headlines(headlines_df, lexicon, run_time), scored_path)
    update_rows = [
        (1, "novel", -1.0),
        (3, "novel", 1.0),
        (2, "not", None),
        (4, "bad", -2.0),
    ]
    updates_df = make_dataframe(spark, "lexicon_updates", update_rows)
    changes_df = enrich.run_lexicon_update(
        lexicon, updates_df, lexicon_path, scored_path
    )
    assert_same_rows(
        changes_df.drop("old_score", "new_score"),
        [("not good", 2, "negative", "positive"), ("novel", 1, "neutral", "positive")],
    )
    full_rescore_df = enrich_headlines(
        headlines_df, VersionedTable(spark, lexicon_path).read(), run_time
    )
    assert_same_rows(read_sentiment(spark, scored_path), collect_rows(full_rescore_df))


def test_compaction_rewrites_only_partition_with_late_data(spark, tmp_path):
    archive_dir = tmp_path / "archive"

    def run_job(rows):
        return compact.run_compaction(
            make_dataframe(spark, "headlines", rows), str(archive_dir)
        )

    def make_fetch_rows(fetch_id, day):
        ingested_at = f"2024-01-0{day}T23:00:00+00:00"
        return [
            headline(None, pos, fetch_id=fetch_id, ingested_at=ingested_at)
            for pos in range(20)
        ]

    initial_rows = make_fetch_rows(1, 1) + make_fetch_rows(3, 2) * 2
    run_job(initial_rows)
    files_before = read_folder_contents(archive_dir)
    assert sum(path.endswith(".parquet") for path in files_before) == 2

    expected = [(date(2024, 1, 1), 2, 40, 0), (date(2024, 1, 2), 1, 20, 20)]
    assert_same_rows(run_job(initial_rows + make_fetch_rows(2, 1)), expected)
    files_after = read_folder_contents(archive_dir)
    changed_partitions = {
        path.split("/")[0] for path, _ in files_after.items() ^ files_before.items()
    }
    assert changed_partitions == {"ingest_day=2024-01-01"}
    assert_same_rows(run_job(initial_rows + make_fetch_rows(2, 1)), expected)
    assert read_folder_contents(archive_dir) == files_after


def test_title_merge_is_idempotent(spark, lexicon, tmp_path):
    def merge(*responses):
        responses_df = make_dataframe(spark, "news_responses", responses)
        merged_df = titles.run_title_merge(responses_df, lexicon, str(tmp_path))
        return merged_df.select("title", "fetch_count", "outcome")

    history_df = make_dataframe(
        spark, "headlines", [headline("old", 0), headline(" both", 1)] * 2
    )
    titles.create_title_table(history_df, lexicon, str(tmp_path))
    expected = [("old", 1, "kept"), ("both", 2, "updated"), ("new", 1, "inserted")]
    assert_same_rows(merge(make_api_response(1, "both", "new")), expected)
    assert_same_rows(merge(make_api_response(1, "both", "new")), expected)
    assert_same_rows(
        merge(make_api_response(1, "both", "new"), make_api_response(2, "new")),
        [("old", 1, "kept"), ("both", 2, "kept"), ("new", 2, "updated")],
    )


def test_refresh_retry_after_scoring_failure_adds_no_duplicates(
    spark, lexicon, tmp_path
):
    lake = refresh.Lake.under(str(tmp_path))
    responses_df = make_dataframe(
        spark, "news_responses", [make_api_response(1, "good", "great")]
    )
    funding_df = make_dataframe(
        spark, "startup_funding", [(1, "Acme", "Fintech", "USA", 2010, 5.0)]
    )
    write_landing_file(tmp_path / "landing", "history.json", "bad")
    before = refresh.rebuild_rollups(funding_df, lexicon, lake)

    (tmp_path / "landing" / "other.json").write_text(TRUNCATED_JSON)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        refresh.run_refresh(responses_df, funding_df, lexicon, lake)
    write_landing_file(tmp_path / "landing", "other.json")
    after = refresh.run_refresh(responses_df, funding_df, lexicon, lake)
    assert_same_rows(
        refresh.compare_refresh(before, after),
        [
            ("before", 1, 0, 1, -100.0, "Bearish", 1, 5.0),
            ("after", 3, 2, 1, 33.33, "Bullish", 1, 5.0),
        ],
    )
