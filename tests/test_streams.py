"""Test that streaming results match batch results regardless of batching, restarts and replays."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fundmood.operators.sentiment import MAX_INLINE_TOKENS
from fundmood.plans import market_sql, streams_sql
from fundmood.plans.inputs import Inputs
from fundmood.plans.news_sql import USABLE_HEADLINES
from fundmood.sources.published import VersionedTable
from fundmood.sources.received import FileFeed, stream_new_files
from fundmood.sources.responses import read_responses
from fundmood.sources.tables import stream_table
from fundmood.streaming import bursts, indexes, runner
from fundmood.streaming.funding import read_funding_rollup, stream_funding_rollup
from fundmood.streaming.ingest import stream_ingest
from fundmood.streaming.titles import read_deduped_titles, stream_dedupe_titles
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    count_buckets_per_version,
    make_dataframe,
    headline,
    collect_rows,
    run_sql,
)


class StreamRecoveryHarness:
    """Streams a shuffled table in three batches, simulating a crash after the second."""

    def __init__(self, spark, source_dir: str, work_dir: Path, table_name: str):
        self.data_dir = str(work_dir / "data")
        self.output = str(work_dir / "output")
        shutil.copytree(
            source_dir, self.data_dir, ignore=shutil.ignore_patterns(f"{table_name}.*")
        )
        rows = pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
        random.Random(5).shuffle(rows)
        self.parts = [rows[offset::3] for offset in range(3)]
        self.inputs = Inputs(spark, self.data_dir)
        self.deliver = lambda batch: append_parquet_file(
            work_dir / "data", table_name, batch
        )
        self.stream = lambda: stream_table(spark, self.data_dir, table_name)

    def run(self, start_query) -> None:
        for batch_id, batch in enumerate(self.parts):
            self.deliver(batch)
            start_query().awaitTermination()
            if batch_id == 1:
                # Simulate a crash between the write and the checkpoint commit to force a replay.
                for commit_file in Path(self.output, "_checkpoint", "commits").glob(
                    "*1*"
                ):
                    commit_file.unlink()


@pytest.fixture
def rehearse(spark, awkward_dir, tmp_path):
    return lambda table_name: StreamRecoveryHarness(
        spark, awkward_dir, tmp_path, table_name
    )


@pytest.fixture(params=[0, MAX_INLINE_TOKENS], ids=["inline_lexicon", "joined_lexicon"])
def any_lexicon(request, spark, awkward_dir):
    """Return the sample lexicon, as is or padded with unused tokens to exceed the inline limit."""
    padding_df = spark.range(request.param).selectExpr(
        "'unused ' || id", "'word'", "1.0D"
    )
    return Inputs(spark, awkward_dir).lexicon.union(padding_df)


def test_sentiment_index(spark, rehearse, any_lexicon):
    harness = rehearse("headlines")
    harness.run(
        lambda: indexes.stream_sentiment_index(
            harness.stream(), any_lexicon, harness.output
        )
    )
    output_table = VersionedTable(spark, harness.output)
    assert_matches_sql(
        output_table.read(), harness.data_dir, streams_sql.PUBLISHED_SENTIMENT_INDEX
    )
    first_version_df = spark.read.parquet(output_table.superseded()[0])
    assert first_version_df.first().total_headlines == len(harness.parts[0])


def test_sector_windows(spark, rehearse, any_lexicon):
    harness = rehearse("headlines")
    harness.run(
        lambda: indexes.stream_sector_windows(
            harness.stream(), any_lexicon, harness.output
        )
    )
    assert_matches_sql(
        VersionedTable(spark, harness.output).read(),
        harness.data_dir,
        streams_sql.SECTOR_WINDOWS,
    )


def test_market_divergence(spark, rehearse, any_lexicon):
    harness = rehearse("headlines")
    static_dfs = any_lexicon, harness.inputs.funding, harness.inputs.crosswalk
    harness.run(
        lambda: indexes.stream_market_divergence(
            harness.stream(), *static_dfs, harness.output
        )
    )
    divergence_df = VersionedTable(spark, harness.output).read()
    assert_matches_sql(divergence_df, harness.data_dir, market_sql.MARKET_DIVERGENCE)


def test_dedupe_titles(spark, rehearse, any_lexicon):
    harness = rehearse("headlines")
    harness.run(
        lambda: stream_dedupe_titles(harness.stream(), any_lexicon, harness.output)
    )
    deduped_df = read_deduped_titles(spark, harness.output)
    assert_matches_sql(
        deduped_df, harness.data_dir, streams_sql.DEDUPED_TITLE_SCORES, ["fetch_id"]
    )
    source_headlines = run_sql(
        harness.data_dir, f"SELECT title, fetch_id FROM {USABLE_HEADLINES}"
    )
    assert set(collect_rows(deduped_df, "title", "fetch_id")) <= set(
        collect_rows(source_headlines)
    )


def test_coverage_bursts(spark, rehearse):
    harness = rehearse("headlines")
    static_dfs = harness.inputs.lexicon, harness.inputs.funding
    harness.run(
        lambda: bursts.stream_coverage_bursts(
            harness.stream(), *static_dfs, harness.output
        )
    )
    bursts_df = bursts.read_bursts(spark, harness.output)
    assert_matches_sql(bursts_df, harness.data_dir, streams_sql.COVERAGE_BURSTS)


def test_funding_rollup(spark, rehearse):
    harness = rehearse("funding_lines")
    harness.run(
        lambda: stream_funding_rollup(
            harness.stream(), harness.inputs.funding, harness.output
        )
    )
    rollup_df = read_funding_rollup(spark, harness.output)
    assert_matches_sql(rollup_df, harness.data_dir, streams_sql.MERGED_FUNDING_ROLLUP)


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    """Uses synthetic response files as input."""

    def collect_fetch_ids(batch_df, batch_id):
        fetch_ids.extend(collect_rows(batch_df, "fetch_id"))

    parallelism = spark.sparkContext.defaultParallelism
    input_dir = tmp_path / "responses"
    fetch_ids = []
    input_dir.mkdir()
    for fetch_id in range(200 * parallelism):
        (input_dir / f"{fetch_id}_at_20240201T000000Z").write_text("{}")
    original_conf = spark.conf.getAll
    feed = FileFeed(stream_new_files(spark, str(input_dir)), read_responses)
    query = runner.start(feed, collect_fetch_ids, str(tmp_path / "output"), None)
    query.awaitTermination()
    assert sorted(fetch_ids) == [(fetch_id,) for fetch_id in range(200 * parallelism)]
    assert feed.files.sparkSession is spark and spark.conf.getAll == original_conf

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert max(task_counts) <= 4 * parallelism


def test_late_row_merges_bursts_at_exact_one_day_gap_in_running_stream(
    spark, lexicon, tmp_path
):
    def append_headlines(*times):
        rows = [
            headline("Acme wins", published_at=f"2024-01-{time}Z") for time in times
        ]
        append_parquet_file(tmp_path, "headlines", rows)

    def await_burst_sizes():
        query.processAllAvailable()
        bursts_df = bursts.read_bursts(spark, output_dir, min_headlines=1).orderBy(
            "first_time"
        )
        return [
            size
            for (size,) in collect_rows(
                bursts_df.filter("name_key = 'acme'"), "headline_count"
            )
        ]

    output_dir = str(tmp_path / "bursts")
    funding_df = make_dataframe(spark, "startup_funding", [(1, "ACME"), (2, "Bolt")])
    append_parquet_file(
        tmp_path, "headlines", [headline("Bolt", published_at="2024-01-01T00:00:00Z")]
    )
    append_headlines("01T12:00:00", "03T12:00:00", "04T12:00:00.000001")
    headlines_df = stream_table(spark, str(tmp_path), "headlines")
    query = bursts.stream_coverage_bursts(
        headlines_df, lexicon, funding_df, output_dir, every="1 second"
    )
    try:
        assert await_burst_sizes() == [1, 1, 1]
        append_headlines("02T12:00:00")
        assert await_burst_sizes() == [3, 1]
        assert count_buckets_per_version(Path(output_dir)) == [2, 1]
    finally:
        query.stop()
