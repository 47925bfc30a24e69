"""Small test cases with hand-calculated expected results. All rows are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from fundmood.plans.catalog import named_queries
from fundmood.schemas import TABLES
from tests.support import (
    LEXICON,
    append_parquet_file,
    assert_same_rows,
    make_delivery_rows,
    headline,
    collect_rows,
    utc_datetime,
)

CROSSWALK = [
    ("web", "Technology"),
    ("medical", "Healthcare"),
    ("cleantech", "CleanTech"),
]
FUNDING = [
    (1, "a", "Technology", "USA", 2010, 2_000e6),
    (2, "b", "Healthcare", "USA", 2010, 125e6),
    (3, "c", "CleanTech", "USA", 2010, 125e6),
    (4, "d", "Education", "USA", 2010, 1e6),
]


@pytest.fixture
def query(spark, tmp_path):
    """Run a named query on the given tables. Omitted tables use default rows or are empty."""

    def run_query(name, *columns, **tables):
        defaults = {"sentiment_lexicon": LEXICON, "sector_crosswalk": CROSSWALK}
        rows_by_table = {**defaults, "startup_funding": FUNDING, **tables}
        for table in TABLES:
            append_parquet_file(tmp_path, table, rows_by_table.get(table, []))
        return collect_rows(named_queries()[name](spark, str(tmp_path)), *columns)

    return run_query


def make_headlines_for_day(day: int, *titles: str) -> list[dict]:
    return [
        headline(title, published_at=f"2024-01-{day:02d}T00:00:00Z") for title in titles
    ]


def test_funding_vs_sentiment_keeps_sectors_without_news_and_drops_unfunded(query):
    headlines = make_headlines_for_day(
        1, "good web", "bad web", "great web", "hospital", "good"
    )
    assert_same_rows(
        query("funding_vs_sentiment", headlines=headlines),
        [
            ("Technology", 1, 2_000e6, 3, 0.2041, 33.33),
            ("Healthcare", 1, 125e6, 1, 0.0, 0.0),
            ("CleanTech", 1, 125e6, 0, None, None),
            ("Education", 1, 1e6, 0, None, None),
        ],
    )


def test_tied_sectors_share_the_lower_rank(query):
    assert_same_rows(
        query(
            "market_divergence",
            headlines=make_headlines_for_day(
                1, "bad web", "bad hospital", "good solar"
            ),
        ),
        [
            ("Technology", 2_000e6, 1, -100.0, 0.0, 1.0, -1.0, False),
            ("Healthcare", 125e6, 1, -100.0, 0.0, 0.0, 0.0, False),
            ("CleanTech", 125e6, 1, 100.0, 1.0, 0.0, 1.0, True),
        ],
    )


def test_single_sector_does_not_diverge(query):
    ranked = query(
        "market_divergence", headlines=make_headlines_for_day(1, "good solar")
    )
    assert ranked == [("CleanTech", 125e6, 1, 100.0, 0.0, 0.0, 0.0, False)]


def test_week_without_news_resets_emerging_streak(query):
    headlines = [
        row
        for day in (7, 8, 22)
        for row in make_headlines_for_day(day, "bad web", "good solar")
    ]
    weekly_rows = query(
        "weekly_divergence",
        "sector",
        "week_start",
        "emerging_weeks",
        headlines=headlines,
    )
    streaks = sorted(
        (week.day, streak)
        for sector, week, streak in weekly_rows
        if sector == "CleanTech"
    )
    assert streaks == [(1, 1), (8, 2), (22, 1)]


def test_day_without_news_ends_a_regime(query):
    headlines = (
        make_headlines_for_day(1, "good")
        + make_headlines_for_day(2, "good", "good")
        + make_headlines_for_day(4, "good")
        + make_headlines_for_day(5, "bad")
    )
    regimes = sorted(query("index_regimes", headlines=headlines))
    assert [(start.day, end.day, *rest) for _, start, end, *rest in regimes] == [
        (1, 2, "Bullish", 2, 3),
        (4, 4, "Bullish", 1, 1),
        (5, 5, "Bearish", 1, 1),
    ]


def test_momentum_window_uses_calendar_days(query):
    headlines = (
        make_headlines_for_day(1, "bad")
        + make_headlines_for_day(7, "good")
        + make_headlines_for_day(8, "good")
        + make_headlines_for_day(22, "good")
    )
    daily_rows = query(
        "sector_momentum", "publish_day", "week_count", "momentum", headlines=headlines
    )
    assert [row[1:] for row in sorted(daily_rows)] == [
        (1, None),
        (2, None),
        (2, 200.0),
        (1, None),
    ]


def test_macro_release_at_midnight_takes_effect_next_day(query):
    releases = [
        ("USA", "cpi", date(2023, 11, 1), 100.0, utc_datetime(2024, 1, 1, 23, 59, 59)),
        ("USA", "cpi", date(2023, 12, 1), 101.0, utc_datetime(2024, 1, 2)),
        ("USA", "cpi", date(2023, 11, 1), 99.0, utc_datetime(2024, 1, 2, 12)),
    ]
    headlines = [
        row for day in (1, 2, 3) for row in make_headlines_for_day(day, "good")
    ]
    tables = {"headlines": headlines, "macro_indicators": releases}
    daily_rows = query("index_with_macro", "publish_day", "cpi", **tables)
    assert [cpi for _, cpi in sorted(daily_rows)] == [None, 100.0, 101.0]


def test_kpi_card_values_and_formatting(query):
    headlines = make_headlines_for_day(
        1, "good", *["plain"] * 1599, *["good", "bad"] * 200
    )
    assert query("kpi_cards", headlines=headlines) == [
        (1, "Total Startups", 3.0, "3"),
        (2, "Total Funding", 2_250e6, "$2.2B"),
        (3, "Avg Deal Size", 750e6, "$750.0M"),
        (4, "ISI Score", 0.05, "+0.1%  Neutral"),
        (5, "Headlines Processed", 2_000.0, "2,000"),
    ]


def test_backtest_signal_ignores_data_at_or_after_cutoff(query):
    def make_funding_lines(delivery_id, delivered_at, *records):
        delivery_rows = make_delivery_rows(
            delivery_id, 1, *(f"{name},,,,{total},,,,," for name, total in records)
        )
        return [
            (delivery_id, line_no, delivered_at, line)
            for _, line_no, _, line in delivery_rows
        ]

    existing_funding = [
        (1, "Acme", 10.0),
        (2, "Bolt", 50.0),
        (3, "Calm", 5.0),
        (4, "CALM!", 7.0),
    ]
    ingested_at_cutoff = {"ingested_at": "2024-02-01T00:00:00+00:00"}
    outcomes = query(
        "backtest_emerging_signal",
        startup_funding=[
            (n, name, None, None, None, total) for n, name, total in existing_funding
        ],
        headlines=[
            headline("Acme wins"),
            headline("Bolt loss"),
            headline("Calm wins", **ingested_at_cutoff),
        ]
        * 5,
        funding_lines=make_funding_lines(
            1, utc_datetime(2024, 2, 1), ("Acme", 100), ("Calm", 6), ("New", 1)
        )
        + make_funding_lines(2, utc_datetime(2024, 2, 29), ("Bolt", 60)),
    )
    assert_same_rows(
        [row[1:] for row in outcomes if row[0] == date(2024, 2, 1)],
        [
            ("emerging", 1, 1, 90.0, 100.0),
            ("covered", 1, 0, 0.0, 0.0),
            ("quiet", 1, 0, 0.0, 0.0),
        ],
    )
