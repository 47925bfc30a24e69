"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from fundmood.operators import funding, mood
from fundmood.operators.archive import get_latest_articles
from fundmood.operators.cohorts import top_startups
from fundmood.operators.sentiment import classify_titles, enrich_headlines
from fundmood.operators.titles import dedupe_titles_global, extreme_headlines
from fundmood.plans.inputs import Inputs
from fundmood.sources.responses import decode_responses
from fundmood.sources.tables import repartition_small_scan
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return Inputs(spark, sample_dir)


def test_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(data):
    plan = get_physical_plan(enrich_headlines(data.headlines, data.lexicon))
    assert "ReadSchema: struct<title:string>" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


def test_lexicon_does_not_bloat_plan_or_leak_temp_views(spark, data):
    assert (
        len(get_physical_plan(enrich_headlines(data.headlines, data.lexicon))) < 20_000
    )
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'lookup*'").isEmpty()


def test_label_filter_does_not_recompute_score(data):
    positive_df = classify_titles(data.headlines, data.lexicon).filter(
        "sentiment_label = 'positive'"
    )
    assert get_physical_plan(positive_df).count("regexp_extract_all") == 1


def test_distribution_shuffles_only_partial_aggregates(data):
    plan = get_physical_plan(
        mood.sentiment_distribution(classify_titles(data.headlines, data.lexicon))
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


def test_fetches_are_deduplicated_before_shuffle_anti_join(data, no_broadcast):
    responses_df = data.table("news_responses")
    plan = get_physical_plan(decode_responses(responses_df, skip=data.headlines))
    assert plan.index("LeftAnti") < plan.index("partial_first")


def test_sector_rollup_pushes_down_filters_and_prunes_columns(data):
    plan = get_physical_plan(funding.sector_rollup(data.by_sector_country, ["Fintech"]))
    scan = plan[plan.rindex("Filter (") :]
    assert (
        "Fintech" in scan
        and "PushedFilters: [IsNotNull" in scan
        and "round_a" not in scan
    )


def test_global_dedupe_uses_partial_aggregation_before_shuffle(data):
    plan = get_physical_plan(dedupe_titles_global(data.headlines))
    assert "partial_min" in plan and "Window" not in plan


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df
