"""Test that sketch and sample estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from fundmood.operators.estimates import (
    estimate_startups,
    sampled_sentiment_index,
    startup_sketches,
)
from fundmood.plans import estimates
from fundmood.plans.estimates_sql import (
    DISTINCT_STARTUPS,
    DISTINCT_TITLES,
    SECTOR_INDEXES,
    SORTED_STAGE_AMOUNTS,
    TERM_COUNTS,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows, run_sql


def index_rows_by_key(result, key_length: int) -> dict:
    return {row[:key_length]: row[key_length:] for row in collect_rows(result)}


@pytest.mark.parametrize(
    "query, exact_sql",
    [
        (estimates.approx_startup_counts, DISTINCT_STARTUPS),
        (estimates.approx_distinct_titles, DISTINCT_TITLES),
    ],
    ids=["startups", "titles"],
)
def test_approx_distinct_counts_are_within_tolerance(
    spark, awkward_dir, query, exact_sql
):
    actual = index_rows_by_key(query(spark, awkward_dir), 2)
    exact = index_rows_by_key(run_sql(awkward_dir, exact_sql), 2)
    assert actual.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert actual[key][0] == row_count
        assert actual[key][1:] == pytest.approx(tuple(distinct_counts), rel=0.05, abs=2)


def test_selection_deduplicates_names_across_groups(spark):
    groups = [
        ("Fintech", "USA"),
        ("Fintech", "GBR"),
        ("Education", "USA"),
        ("Other", "USA"),
    ]
    records = [
        (0, name, *group, None, 1.0) for name in ("Acme", "", None) for group in groups
    ]
    sketches_df = startup_sketches(
        make_dataframe(spark, "startup_funding", records * 2)
    )
    for sectors, expected in (
        (["Fintech", "Education"], (18, 2)),
        (["Aerospace"], (0, 0)),
    ):
        actual = index_rows_by_key(estimate_startups(sketches_df, sectors, "mine"), 2)
        assert actual["selection", "mine"] == expected


def test_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    rows = [(n, str(n), "Fintech", "USA", None, 1.0) for n in range(20_000)]
    funding_df = make_dataframe(spark, "startup_funding", rows).coalesce(1)
    baseline_df = estimate_startups(startup_sketches(funding_df))
    actual_df = estimate_startups(
        startup_sketches(funding_df.union(funding_df).repartition(5))
    )
    assert_same_rows(
        actual_df,
        [
            (*key, 2 * row_count, name_count)
            for *key, row_count, name_count in collect_rows(baseline_df)
        ],
    )


def test_approx_quantiles_are_within_rank_error(spark, awkward_dir):
    exact = index_rows_by_key(run_sql(awkward_dir, SORTED_STAGE_AMOUNTS), 2)
    actual = collect_rows(estimates.approx_funding_quantiles(spark, awkward_dir))
    assert len(actual) == 5 * len(exact)
    for sector, stage, percentile, n, amount in actual:
        (amounts,) = exact[sector, stage]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert n == len(amounts) and min_rank <= max_rank
        assert min_rank - n / 100 - 1 <= n * percentile / 100 <= max_rank + n / 100 + 1


def test_frequent_terms_are_exact(spark, awkward_dir):
    term_counts = collect_rows(run_sql(awkward_dir, TERM_COUNTS))
    frequent_terms = [row for row in term_counts if row[3] * 100 >= row[2]]
    assert_same_rows(
        estimates.approx_frequent_terms(spark, awkward_dir), frequent_terms
    )


def test_sampled_index_is_within_tolerance_and_exact_for_small_sectors(
    spark, awkward_dir
):
    exact = index_rows_by_key(run_sql(awkward_dir, SECTOR_INDEXES), 1)
    actual = index_rows_by_key(estimates.sampled_sentiment_index(spark, awkward_dir), 1)
    assert actual.keys() == exact.keys()
    for sector, (row_count, index) in exact.items():
        tolerance = 9 if row_count > 2000 else 1e-9
        assert actual[sector] == (
            row_count,
            min(row_count, 2000),
            pytest.approx(index, abs=tolerance),
        )


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    spark, lexicon
):
    headlines_df = spark.range(30_000).withColumn(
        "title", F.when(F.col("id") < 10_000, "good")
    )

    def estimate_index(df, seed):
        return sampled_sentiment_index(df, lexicon, "id", seed=seed).first()

    estimate = estimate_index(headlines_df, 1)
    assert estimate == ("other", 30_000, 2_000, pytest.approx(100 / 3, abs=5))
    assert (
        estimate_index(headlines_df.repartition(3), 1)
        == estimate
        != estimate_index(headlines_df, 2)
    )
