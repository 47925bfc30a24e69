"""Test dashboard metrics on a dataset small enough to verify by hand."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from fundmood.functions.measures import index_label, index_tone, isi_score
from fundmood.jobs.rollups import load_rollups, materialize_rollups
from fundmood.operators import funding, mood, reports, views
from fundmood.operators.sentiment import enrich_headlines
from fundmood.schemas import AMOUNT_COLUMNS
from fundmood.sources.tables import read_funding
from tests.support import assert_same_rows, make_dataframe, collect_rows

MILLION = 1e6

RECORDS = [
    ("Acme", "Technology", "USA", 2000, 1 * MILLION, 1 * MILLION, 0, 0, 0, 0),
    ("Acme", "Technology", "USA", 2000, 3 * MILLION, 0, 3 * MILLION, 0, 0, 0),
    ("Acme", "Technology", "GBR", 2015, 8 * MILLION, 0, 0, 8 * MILLION, 0, 0),
    (
        "Bolt",
        "Fintech",
        "USA",
        2016,
        12 * MILLION,
        2 * MILLION,
        4 * MILLION,
        0,
        0,
        6 * MILLION,
    ),
    ("Core", "Other", "USA", 2010, 5 * MILLION, 5 * MILLION, 0, 0, 0, 0),
    ("Dune", "Fintech", "", 2010, 7 * MILLION, 0, 7 * MILLION, 0, 0, 0),
    ("Echo", "Fintech", None, 1999, 9 * MILLION, 0, 0, 0, 9 * MILLION, 0),
    ("Fern", None, "USA", 2005, 2 * MILLION, 2 * MILLION, 0, 0, 0, 0),
    ("Gale", "Healthcare", "DEU", 2005, 0, 0, 0, 0, 0, 0),
    (None, "Healthcare", "DEU", None, 1 * MILLION, None, None, None, None, None),
    ("Hull", "Education", None, 2001, 1 * MILLION, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def records(spark):
    return make_dataframe(
        spark, "startup_funding", [(n, *record) for n, record in enumerate(RECORDS)]
    )


@pytest.fixture(scope="module")
def scored(spark, lexicon):
    return enrich_headlines(
        make_dataframe(spark, "title string", [("good",)] * 1234 + [(None,)]), lexicon
    )


@pytest.fixture(scope="module")
def stored(spark, records, scored, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rollups"))
    materialize_rollups(records.limit(1), scored.limit(1), path)
    materialize_rollups(records, scored, path)
    return load_rollups(spark, path)


def test_rollup_counts_distinct_names_and_preserves_null_sums(stored):
    assert_same_rows(
        stored.funding.select(*stored.funding.columns[:6]),
        [
            ("Technology", "USA", 1, 4 * MILLION, 2 * MILLION, 1 * MILLION),
            ("Technology", "GBR", 1, 8 * MILLION, 8 * MILLION, 0.0),
            ("Fintech", "USA", 1, 12 * MILLION, 12 * MILLION, 2 * MILLION),
            ("Other", "USA", 1, 5 * MILLION, 5 * MILLION, 5 * MILLION),
            ("Healthcare", "DEU", 0, 1 * MILLION, 1 * MILLION, None),
        ],
    )


def test_report_tables_are_sorted_in_display_order(stored):
    tables = reports.report_tables(stored)
    assert collect_rows(tables["options"]) == [
        ("Fintech",),
        ("Healthcare",),
        ("Technology",),
    ]
    assert collect_rows(tables["sectors"]) == [
        ("Healthcare", 0, 1 * MILLION, 1 * MILLION, 3),
        ("Fintech", 1, 12 * MILLION, 12 * MILLION, 1),
        ("Technology", 2, 12 * MILLION, 5 * MILLION, 2),
    ]
    # Education has no record with a country, so it is excluded from both options and trends.
    assert collect_rows(tables["trends"]) == [
        (2000, "Technology", 4 * MILLION),
        (2010, "Fintech", 7 * MILLION),
        (2015, "Technology", 8 * MILLION),
    ]
    assert collect_rows(
        tables["funnel"], "stage", "stage_count", "percent_of_seed"
    ) == [
        ("Seed", 4, 100),
        ("Series A", 3, 75),
        ("Series B", 1, 25),
        ("Series C", 1, 25),
        ("Series D", 1, 25),
    ]


def test_snapshot_breaks_ties_by_name_and_summarizes_metrics(stored):
    snapshot = reports.market_snapshot(stored).first()
    assert snapshot[:5] == (3, 3, 25 * MILLION, 25 * MILLION / 3, "Fintech")
    assert snapshot.summary == (
        "3 startups in 3 sectors are tracked, and Fintech is the leader in capital raised."
        " The mood of 1,235 headlines is slightly positive, with the sentiment index at +99.9%."
    )


def test_snapshot_handles_selection_without_startups_or_sectors(stored):
    assert reports.market_snapshot(stored, ["Healthcare"]).first()[:4] == (
        0,
        1,
        1 * MILLION,
        0.0,
    )
    empty_snapshot = reports.market_snapshot(stored, ["Aerospace"]).first()
    assert (
        empty_snapshot.top_sector,
        empty_snapshot.summary,
        empty_snapshot.total_headlines,
    ) == (None, None, 1235)


@pytest.mark.parametrize("selection", [[], "Fintech"])
def test_rejects_empty_or_malformed_selection(stored, selection):
    with pytest.raises(ValueError, match="selection"):
        reports.report_tables(stored, selection)
    with pytest.raises(ValueError, match="selection"):
        funding.funding_kpis(stored.funding, {"mine": selection})


def test_sentiment_card_is_null_for_missing_label(stored):
    assert mood.sentiment_breakdown(stored.sentiment).first()[-3:] == (
        "Positive: 1,234 headlines, +0.459",
        "Neutral: 1 headlines, +0.000",
        None,
    )


def test_views_are_queryable_and_replaced_on_reregistration(
    spark, records, scored, stored
):
    views.register_views(records.limit(1), scored.limit(1))
    views.register_views(records, scored)
    assert (
        spark.sql("SELECT sum(round_A) FROM startup_funding").first()[0] == 14 * MILLION
    )
    for view_df, materialized_df in zip(views.rollups_from_views(spark), stored):
        assert_same_rows(view_df, collect_rows(materialized_df))


def test_index_rounds_half_to_even_and_labels_rounded_value(spark):
    cases = [
        (0, 0, 0, 0.0, "Neutral", "neutral"),
        (6, 2, 10, 40.0, "Bullish", "slightly positive"),
        (1, 0, 20, 5.0, "Neutral", "slightly positive"),
        (0, 1, 20, -5.0, "Neutral", "slightly negative"),
        (1, 2, 3, -33.33, "Bearish", "slightly negative"),
        (1, 0, 32, 3.12, "Neutral", "slightly positive"),
        (1251, 0, 25000, 5.0, "Neutral", "slightly positive"),
        (0, 1, 10**6, 0.0, "Neutral", "neutral"),
    ]
    counts_df = make_dataframe(
        spark, "positive_count long, negative_count long, headline_count long", cases
    )
    index = isi_score()
    actual = collect_rows(
        counts_df.select("*", index, index_label(index), index_tone(index))
    )
    assert actual == cases
    assert math.copysign(1, actual[-1][3]) == 1


def test_decimal_amounts_are_accepted(spark, tmp_path):
    amount_fields = ", ".join(
        f"{name.upper()} decimal(18, 2)" for name in AMOUNT_COLUMNS
    )
    schema = f"name string, sector string, country_code string, founded_year double, {amount_fields}"
    export_df = make_dataframe(
        spark, schema, [("Acme", "Fintech", "USA", 2010.0, *[Decimal("1.25")] * 6)]
    )
    export_df.write.parquet(str(tmp_path / "export"))
    trends_df = funding.sector_trends(read_funding(spark, str(tmp_path / "export")))
    assert collect_rows(trends_df) == [(2010, "Fintech", 1.25)]
