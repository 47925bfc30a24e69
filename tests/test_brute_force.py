"""Check reports against plain Python reference implementations on sample and edge-case data."""

from __future__ import annotations

import math
import re
import statistics
import string
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import datetime, time, timedelta
from itertools import combinations, pairwise, product
from types import SimpleNamespace

import pytest

from fundmood.functions.taxonomy import BROAD, MARKET
from fundmood.operators.sentiment import score_sentiment
from fundmood.plans.inputs import Inputs
from tests import plain
from tests.plain import group_rows, index, net_index, safe_divide
from tests.support import assert_same_rows, collect_rows

YEARS = range(2000, 2016)
STAGES = {
    "seed": "Seed",
    **{f"round_{letter}": f"Series {letter.upper()}" for letter in "abcd"},
}
LABELS = ("positive", "neutral", "negative")
DAY, WEEK = timedelta(days=1), timedelta(days=7)
FUNDING_ANNOUNCEMENT_PATTERN = re.compile(
    r"(?:raises|secures|closes)\s+\$([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)"
    r"(?:\s*(million|billion|k|m|b)(?![^\W\d_]))?"
)

REFERENCE_IMPLEMENTATIONS: dict[str, Callable[[SimpleNamespace], Iterator[tuple]]] = {}


def expected(rows: Callable) -> Callable:
    REFERENCE_IMPLEMENTATIONS[rows.__name__] = rows
    return rows


@pytest.fixture(scope="module")
def data(spark, awkward_dir) -> SimpleNamespace:
    """Load tables as rows. Only sentiment scores come from the library; other tests cover them."""
    tables = ("headlines", "startup_funding", "headline_ratings", "macro_indicators")
    headlines, records, ratings, macro = (
        plain.read_rows(awkward_dir, name) for name in tables
    )
    inputs = Inputs(spark, awkward_dir)
    titles_df = inputs.headlines.select("title").union(inputs.ratings.select("title"))
    scores = dict(collect_rows(score_sentiment(titles_df, inputs.lexicon)))

    for record in records:
        record.key, record.total = (
            " ".join(plain.words(record.name)),
            record.funding_total_usd or 0,
        )
    keys_by_first_word = group_rows(
        {record.key for record in records if record.key}, lambda key: key.split()[0]
    )
    for row in headlines + ratings:
        row.score, row.words = scores[row.title], plain.words(row.title)
        rounded = round(row.score, 4)
        row.label = (
            "positive"
            if rounded >= 0.05
            else "negative" if rounded <= -0.05 else "neutral"
        )
    for row in headlines:
        row.source = row.source or ""
        row.sector = plain.tag(row.title, plain.MARKET_KEYWORDS, "other")
        row.published, row.ingested = map(
            plain.instant, (row.published_at, row.ingested_at)
        )
        row.day = row.published and row.published.date()
        row.week = row.day and row.day - row.day.weekday() * DAY
        padded_title = f" {' '.join(row.words)} "
        row.names = {
            k
            for word in row.words
            for k in keys_by_first_word.get(word, ())
            if f" {k} " in padded_title
        }

    funded = [r for r in records if r.sector is not None and r.total > 0]
    return SimpleNamespace(
        read=lambda name: plain.read_rows(awkward_dir, name),
        headlines=headlines,
        dated=[row for row in headlines if row.published],
        records=records,
        funded=funded,
        valid=[record for record in funded if record.country_code],
        ratings=[row for row in ratings if row.title is not None],
        macro=[row for row in macro if row.reading is not None],
    )


def total(records) -> float:
    return math.fsum(record.total for record in records if record.total > 0)


def trends(data) -> dict[tuple, float]:
    cohorts = [
        r for r in data.funded if r.founded_year in YEARS and r.sector != "Other"
    ]
    return {
        key: total(rows)
        for key, rows in group_rows(cohorts, "founded_year", "sector").items()
    }


def compute_yearly_means(data, series: str) -> dict[tuple, float]:
    releases = [row for row in data.macro if row.series_name == series]
    monthly_groups = group_rows(releases, "country_code", "month_start").values()
    latest_releases = [
        max(group, key=lambda row: row.released_at) for group in monthly_groups
    ]
    yearly_groups = group_rows(
        latest_releases, lambda row: (row.country_code, row.month_start.year)
    )
    return {
        key: statistics.fmean(row.reading for row in rows)
        for key, rows in yearly_groups.items()
    }


def aggregate_funding_by(data, key: str) -> dict[str, tuple[int, float]]:
    """Count startups (distinct per sector and country) and sum funding for the default sectors."""
    groups = group_rows(
        (record for record in data.valid if record.sector != "Other"), key
    )
    named_records = {
        value: [r for r in rows if r.name is not None] for value, rows in groups.items()
    }
    return {
        value: (
            len(group_rows(named_records[value], "sector", "country_code", "name")),
            total(rows),
        )
        for value, rows in groups.items()
    }


def find_mentions(data) -> dict[str, list]:
    pairs_by_name = group_rows(
        ((key, row) for row in data.headlines for key in row.names), lambda p: p[0]
    )
    return {key: [row for _, row in pairs] for key, pairs in pairs_by_name.items()}


def announcement(title: str | None) -> tuple[float, str | None, str] | None:
    """Parse a funding announcement into (amount, stage, text before the verb), or return None."""
    if not (match := FUNDING_ANNOUNCEMENT_PATTERN.search((title or "").lower())):
        return None
    multiplier = {"k": 1e3, "m": 1e6, "b": 1e9}[match[2][0]] if match[2] else 1
    amount = float(match[1].replace(",", "")) * multiplier
    stage_match = re.search(
        r" (seed|series [a-d]) ", f" {' '.join(plain.words(title))} "
    )
    return (
        round(amount, 6),
        stage_match and stage_match[1].title(),
        match.string[: match.start()],
    )


@expected
def funding_growth(data):
    totals = trends(data)
    for sector, year in product({sector for _, sector in totals}, YEARS):
        current, previous = (totals.get((y, sector), 0.0) for y in (year, year - 1))
        year_total = sum(amount for (y, _), amount in totals.items() if y == year)
        running_total = math.fsum(
            totals.get((y, sector), 0) for y in range(2000, year + 1)
        )
        growth = safe_divide(100 * (current - previous), previous)
        yield sector, year, current, growth, safe_divide(
            100 * current, year_total
        ), running_total


@expected
def cohort_progression(data):
    cohorts = [
        r for r in data.records if r.sector is not None and r.founded_year in YEARS
    ]
    for key, rows in group_rows(cohorts, "sector", "founded_year").items():
        for stages in pairwise(STAGES):
            transitions = Counter(
                tuple((getattr(r, stage) or 0) > 0 for stage in stages) for r in rows
            )
            reached = transitions[True, True] + transitions[True, False]
            advanced = transitions[True, True]
            conversion = safe_divide(100 * advanced, reached)
            yield *key, STAGES[stages[0]], reached, advanced, transitions[
                False, True
            ], conversion


@expected
def funding_subtotals(data):
    columns = {"s": "sector", "c": "country_code", "y": "founded_year"}
    for grain in (
        "".join(subset) for size in range(4) for subset in combinations(columns, size)
    ):
        group_columns = [
            column if initial in grain else "" for initial, column in columns.items()
        ]
        groups = group_rows(
            data.valid,
            lambda r: tuple(getattr(r, name, None) for name in group_columns),
        )
        for key, rows in groups.items():
            yield grain or "all", *key, len(rows), len(
                {r.name for r in rows} - {None}
            ), total(rows)


@expected
def top_startups(data):
    named_records = [record for record in data.valid if record.name is not None]
    for key, rows in group_rows(named_records, "sector", "country_code").items():
        max_funding = {
            name: max(r.total for r in group)
            for name, group in group_rows(rows, "name").items()
        }
        for rank, name in enumerate(
            sorted(max_funding, key=lambda name: (-max_funding[name], name))[:10], 1
        ):
            yield *key, rank, name, max_funding[name], 100 * max_funding[name] / sum(
                max_funding.values()
            )


@expected
def funding_concentration(data):
    for sector, rows in group_rows(data.valid, "sector").items():
        values, n = sorted(record.total for record in rows), len(rows)
        top_share = 100 * sum(values[-math.ceil(n / 100) :]) / sum(values)
        gini = (
            sum((2 * rank - n - 1) * v for rank, v in enumerate(values, 1))
            / n
            / sum(values)
        )
        yield sector, n, plain.nearest_rank_percentile(
            values, 50
        ), plain.nearest_rank_percentile(values, 90), top_share, gini


@expected
def real_funding_trends(data):
    yearly_cpi = compute_yearly_means(data, "cpi")
    for (year, sector), amount in trends(data).items():
        cpi = yearly_cpi.get(("USA", year))
        yield year, sector, amount, cpi, safe_divide(
            amount * yearly_cpi["USA", 2015], cpi
        )


@expected
def funding_vs_interest_rate(data):
    rates = compute_yearly_means(data, "interest_rate")
    funded = [r for r in data.records if r.total > 0 and r.founded_year in YEARS]
    cohorts = group_rows(funded, "country_code", "founded_year")
    for country, join_keys in group_rows(
        cohorts.keys() & rates.keys(), lambda key: key[0]
    ).items():
        country_rates = [rates[k] for k in join_keys]
        log_funding = [math.log10(total(cohorts[k])) for k in join_keys]
        yield country, len(join_keys), statistics.fmean(
            country_rates
        ), plain.pearson_correlation(country_rates, log_funding)


@expected
def validate_funding(data):
    def get_stage_amounts(record):
        return [getattr(record, stage) or 0 for stage in STAGES]

    def get_dedup_key(record):
        return tuple(
            value for name, value in vars(record).items() if name != "record_id"
        )

    duplicate_groups = group_rows(data.records, get_dedup_key)
    min_record_ids = {
        key: min(record.record_id for record in rows)
        for key, rows in duplicate_groups.items()
    }
    rules = {
        "no_name": lambda r: not r.name,
        "no_country": lambda r: not r.country_code,
        "no_sector": lambda r: r.sector is None,
        "other_sector": lambda r: r.sector == "Other",
        "no_funding": lambda r: r.total <= 0,
        "year_outside": lambda r: r.founded_year not in YEARS,
        "negative_stage": lambda r: min(get_stage_amounts(r)) < 0,
        "stages_exceed_total": lambda r: sum(max(a, 0) for a in get_stage_amounts(r))
        > r.total
        > 0,
        "repeated_record": lambda r: min_record_ids[get_dedup_key(r)] < r.record_id,
    }
    for name, violates_rule in rules.items():
        failed_records = list(filter(violates_rule, data.records))
        yield name, len(failed_records), total(failed_records), len(data.records)


@expected
def validate_headlines(data):
    for source, rows in group_rows(data.headlines, "source").items():
        yield (
            source,
            len(rows),
            sum((r.title or "").strip() in ("", "[Removed]") for r in rows),
            sum(not r.published for r in rows),
            sum(
                bool(r.published and r.ingested and r.published > r.ingested)
                for r in rows
            ),
            sum(not r.url for r in rows),
            len(rows) - len({(r.fetch_id, r.pos) for r in rows}),
        )


@expected
def missed_articles(data):
    english_articles = (
        article for article in data.read("news_articles") if article.lang == "en"
    )
    publish_times = filter(
        None,
        {
            a.article_id: plain.instant(a.published_at) for a in english_articles
        }.values(),
    )
    window_counts = Counter(
        ((t + timedelta(hours=3)).date(), t.hour // 3) for t in publish_times
    )
    for (day, windows), page_size in product(
        group_rows(window_counts, lambda w: w[0]).items(), (10, 50, 100)
    ):
        article_count = sum(window_counts[window] for window in windows)
        missed_count = sum(
            max(window_counts[window] - page_size, 0) for window in windows
        )
        yield day, page_size, article_count, missed_count, 100 * missed_count / article_count


@expected
def taxonomy_crosstab(data):
    def classify_broad_sector(row):
        text = f"{row.title or ''} {row.description or ''}"
        return plain.tag(text, plain.BROAD_KEYWORDS, "Other")

    for article_sector, rows in group_rows(
        data.headlines, classify_broad_sector
    ).items():
        for title_sector, count in Counter(row.sector for row in rows).items():
            yield article_sector, title_sector, count, 100 * count / len(rows)


@expected
def announced_rounds(data):
    for title, rows in group_rows(data.headlines, "title").items():
        if parsed := announcement(title):
            yield title, *parsed[:2], rows[0].sector, len(rows)


@expected
def trending_terms(data):
    weekly_counts = {
        week: Counter(
            w for title in {r.title for r in rows} for w in set(plain.words(title))
        )
        for week, rows in group_rows(data.dated, "week").items()
    }
    for week, current in weekly_counts.items():
        previous = weekly_counts.get(week - WEEK, Counter())
        terms = [
            (w, n, previous[w], (n + 1) / (previous[w] + 1))
            for w, n in current.items()
            if n >= 5
        ]
        for rank, term in enumerate(
            sorted(terms, key=lambda t: (-t[3], -t[1], t[0]))[:20], 1
        ):
            yield week, rank, *term


@expected
def fetch_freshness(data):
    for source, rows in group_rows(
        (r for r in data.dated if r.url and r.ingested), "source"
    ).items():
        lags = sorted(
            (
                min(r.ingested for r in group) - min(r.published for r in group)
            ).total_seconds()
            for group in group_rows(rows, "url").values()
        )
        quantiles = (
            plain.nearest_rank_percentile(lags, percentile)
            for percentile in (50, 95, 100)
        )
        yield source, len(lags), sum(lag > 10_800 for lag in lags), *quantiles


@expected
def outlet_scoops(data):
    delays = []
    for title, rows in group_rows(
        data.dated, lambda row: (row.title or "").strip()
    ).items():
        first_published = {
            s: min(r.published for r in group)
            for s, group in group_rows(rows, "source").items()
        }
        if len(first_published) > 1 and title not in ("", "[Removed]"):
            delays += [
                (s, (t - min(first_published.values())).total_seconds())
                for s, t in first_published.items()
            ]
    for source, source_delays in group_rows(delays, lambda pair: pair[0]).items():
        seconds = [delay for _, delay in source_delays]
        yield source, len(source_delays), seconds.count(0), statistics.fmean(seconds)


@expected
def sector_sentiment(data):
    crosswalk = {
        row.news_sector: row.funding_sector for row in data.read("sector_crosswalk")
    }
    for sector, rows in group_rows(data.headlines, "sector").items():
        label_counts = Counter(row.label for row in rows)
        counts = len(rows), label_counts["positive"], label_counts["negative"]
        yield sector, crosswalk.get(sector), *counts, plain.mean_score(rows), *index(
            rows
        )


@expected
def index_by_refresh(data):
    def get_window_start(row):
        return datetime.combine(row.ingested, time(row.ingested.hour // 3 * 3))

    cumulative_rows, previous_label = [], None
    for start, rows in sorted(
        group_rows((r for r in data.headlines if r.ingested), get_window_start).items()
    ):
        cumulative_rows += rows
        score, label = index(cumulative_rows)
        yield start, len(rows), len(
            cumulative_rows
        ), score, label, previous_label not in (None, label)
        previous_label = label


@expected
def sector_momentum(data):
    daily_rows = group_rows(data.dated, "sector", "day")
    for (sector, day), rows in daily_rows.items():
        current_week, previous_week = (
            [
                row
                for offset in offsets
                for row in daily_rows.get((sector, day - offset * DAY), ())
            ]
            for offsets in (range(7), range(7, 14))
        )
        momentum = (
            net_index(current_week) - net_index(previous_week)
            if previous_week
            else None
        )
        yield sector, day, len(rows), net_index(rows), len(current_week), net_index(
            current_week
        ), momentum


@expected
def index_regimes(data):
    daily_rows = group_rows(data.dated, "sector", "day")
    labels = {key: index(rows)[1] for key, rows in daily_rows.items()}
    for (sector, start_day), label in labels.items():
        if labels.get((sector, start_day - DAY)) != label:
            regime_days = [start_day]
            while labels.get((sector, regime_days[-1] + DAY)) == label:
                regime_days.append(regime_days[-1] + DAY)
            yield sector, start_day, regime_days[-1], label, len(regime_days), sum(
                len(daily_rows[sector, d]) for d in regime_days
            )


@expected
def coverage_spikes(data):
    daily_rows = group_rows(data.dated, "sector", "day")
    for (sector, day), rows in daily_rows.items():
        baseline = [
            len(daily_rows.get((sector, day - offset * DAY), ()))
            for offset in range(1, 29)
        ]
        mean = statistics.fmean(baseline)
        stddev = statistics.pstdev(baseline)
        if sum(map(bool, baseline)) >= 7 and stddev and (len(rows) - mean) / stddev > 3:
            yield sector, day, len(rows), mean, (len(rows) - mean) / stddev, net_index(
                rows
            )


@expected
def index_with_macro(data):
    releases = group_rows(
        (row for row in data.macro if row.country_code == "USA"), "series_name"
    )

    def get_reading_as_of(series, day):
        prior_releases = [
            row
            for row in releases[series]
            if row.released_at < datetime.combine(day, time())
        ]
        latest = max(
            prior_releases,
            key=lambda row: (row.month_start, row.released_at),
            default=None,
        )
        return (latest.reading, latest.month_start) if latest else (None, None)

    for day, rows in group_rows(data.dated, "day").items():
        yield day, len(rows), index(rows)[0], *get_reading_as_of(
            "interest_rate", day
        ), *get_reading_as_of("cpi", day)


@expected
def source_sentiment(data):
    total_count = len(data.headlines)
    total_net_count = plain.net_count(data.headlines)
    for source, rows in group_rows(data.headlines, "source").items():
        titles = {row.title for row in rows} - {None}
        leave_one_out_index = safe_divide(
            100 * (total_net_count - plain.net_count(rows)), total_count - len(rows)
        )
        yield source, len(rows), len(titles), 100 * len(rows) / total_count, net_index(
            rows
        ), leave_one_out_index


@expected
def repeat_effect_on_index(data):
    dedup_keys = {
        "rows": id,
        "source_titles": lambda row: (row.source, row.title or ""),
        "titles": lambda row: row.title or "",
    }
    for basis, key_fn in dedup_keys.items():
        deduplicated = [
            group[0] for group in group_rows(data.headlines, key_fn).values()
        ]
        for sector, rows in {
            "all": deduplicated,
            **group_rows(deduplicated, "sector"),
        }.items():
            yield basis, sector, len(rows), *index(rows)


@expected
def extreme_headlines(data):
    non_neutral_rows = (row for row in data.dated if row.label != "neutral")
    for key, rows in group_rows(non_neutral_rows, "week", "sector", "label").items():
        title_counts = Counter((row.title, row.score) for row in rows)
        for rank, scored_title in enumerate(
            sorted(title_counts, key=lambda t: (-abs(t[1]), t[0]))[:5], 1
        ):
            yield *key, rank, *scored_title, title_counts[scored_title]


@expected
def sentiment_drivers(data):
    def tokenize(title):
        token_pairs = (
            (token, token.strip(string.punctuation)) for token in (title or "").split()
        )
        return [
            (stripped if len(stripped) > 2 else token).lower()
            for token, stripped in token_pairs
        ]

    valences = {
        e.token: e.valence for e in data.read("sentiment_lexicon") if e.kind == "word"
    }
    for sector, rows in group_rows(data.headlines, "sector").items():
        counts = Counter(
            t for row in rows for t in tokenize(row.title) if t in valences
        )
        for direction, sign in (("positive", 1), ("negative", -1)):
            weights = {
                token: sign * round(n * valences[token], 6)
                for token, n in counts.items()
            }
            ranked_tokens = sorted(
                (-weight, token) for token, weight in weights.items() if weight > 0
            )
            for rank, (_, token) in enumerate(ranked_tokens[:10], 1):
                yield sector, direction, rank, token, counts[token], sign * weights[
                    token
                ]


@expected
def lexicon_vs_ratings(data):
    confusion_matrix = Counter((row.rated_label, row.label) for row in data.ratings)
    for rated, predicted in product(LABELS, LABELS):
        count = confusion_matrix[rated, predicted]
        recall = safe_divide(
            count, sum(confusion_matrix[rated, label] for label in LABELS)
        )
        yield rated, predicted, count, recall, safe_divide(
            count, sum(confusion_matrix[x, predicted] for x in LABELS)
        )


@expected
def learn_word_polarity(data):
    valences = {entry.token: entry.valence for entry in data.read("sentiment_lexicon")}
    ratings_by_label = group_rows(data.ratings, "rated_label")
    positive_counts, negative_counts = (
        Counter(w for r in ratings_by_label[x] for w in set(r.words))
        for x in LABELS[::2]
    )
    prior = (len(ratings_by_label["negative"]) + 2) / (
        len(ratings_by_label["positive"]) + 2
    )
    for term in (
        term
        for term, count in (positive_counts + negative_counts).items()
        if count >= 10
    ):
        polarity = math.log(
            (positive_counts[term] + 1) / (negative_counts[term] + 1) * prior
        )
        yield term, positive_counts[term], negative_counts[
            term
        ], polarity, valences.get(term)


@expected
def funding_vs_sentiment(data):
    crosswalk = {
        row.news_sector: row.funding_sector for row in data.read("sector_crosswalk")
    }
    headlines_by_sector = group_rows(
        data.headlines, lambda row: crosswalk.get(row.sector)
    )
    for sector, funding_metrics in aggregate_funding_by(data, "sector").items():
        rows = headlines_by_sector.get(sector, [])
        sentiment_metrics = (
            (plain.mean_score(rows), index(rows)[0]) if rows else (None, None)
        )
        yield sector, *funding_metrics, len(rows), *sentiment_metrics


@expected
def market_divergence(data):
    sector_metrics = [
        (s, funding, n, score)
        for s, _, funding, n, _, score in funding_vs_sentiment(data)
        if n
    ]
    divergences = plain.divergences(
        [row[3] for row in sector_metrics], [row[1] for row in sector_metrics]
    )
    return (row + divergence for row, divergence in zip(sector_metrics, divergences))


@expected
def emerging_startups(data):
    max_funding = {
        key: max(r.total for r in group)
        for key, group in group_rows(data.records, "key").items()
    }
    startup_metrics = [
        (key, max_funding[key], len(rows), net_index(rows))
        for key, rows in find_mentions(data).items()
        if len(rows) >= 5 and max_funding[key] > 0
    ]
    divergences = plain.divergences(
        [row[3] for row in startup_metrics], [row[1] for row in startup_metrics]
    )
    return (row + divergence for row, divergence in zip(startup_metrics, divergences))


@expected
def weekly_divergence(data):
    streaks = {}
    for week, rows in sorted(group_rows(data.dated, "week").items()):
        week_data = SimpleNamespace(**{**vars(data), "headlines": rows})
        for sector, _, count, score, _, _, divergence, is_emerging in market_divergence(
            week_data
        ):
            streaks[week, sector] = (
                streaks.get((week - WEEK, sector), 0) + 1 if is_emerging else 0
            )
            yield week, sector, count, score, divergence, is_emerging, streaks[
                week, sector
            ]


@expected
def fresh_capital_by_sector(data):
    records_by_name = group_rows((record for record in data.valid if record.key), "key")
    sector_by_name = {
        key: max((r.total, r.sector) for r in rows)[1]
        for key, rows in records_by_name.items()
    }
    deals = set()
    for amount, stage, subject in filter(
        None, map(announcement, group_rows(data.headlines, "title"))
    ):
        padded_subject = f" {' '.join(plain.words(subject))} "
        if matches := [
            (len(key), key) for key in sector_by_name if f" {key} " in padded_subject
        ]:
            deals.add((max(matches)[1], amount, stage))
    for sector, rows in group_rows(data.valid, "sector").items():
        announced_amounts = [
            amount for key, amount, _ in deals if sector_by_name[key] == sector
        ]
        shares = total(rows) / total(data.valid), sum(announced_amounts) / sum(
            deal[1] for deal in deals
        )
        yield sector, total(rows), len(announced_amounts), math.fsum(
            announced_amounts
        ), *(100 * s for s in shares)


@expected
def country_sentiment(data):
    records_by_country = group_rows(data.records, "country_code")
    for country, (_, funding) in aggregate_funding_by(data, "country_code").items():
        name_keys = {record.key for record in records_by_country[country]}
        rows = [row for row in data.headlines if row.names & name_keys]
        yield country, funding, len(rows), net_index(rows)


@expected
def funding_sentiment_correlation(data):
    mentions = find_mentions(data)
    for sector, rows in group_rows(
        (r for r in data.funded if r.key in mentions), "sector"
    ).items():
        max_funding = {
            key: max(r.total for r in group)
            for key, group in group_rows(rows, "key").items()
        }
        amounts = list(max_funding.values())
        mention_counts = [len(mentions[key]) for key in max_funding]
        log_funding_and_sentiment = list(map(math.log10, amounts)), [
            net_index(mentions[key]) for key in max_funding
        ]
        ranks = plain.average_ranks(amounts), plain.average_ranks(mention_counts)
        yield sector, len(max_funding), plain.pearson_correlation(
            *log_funding_and_sentiment
        ), plain.pearson_correlation(*ranks)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_report_matches_reference_implementation(result_of, data, name):
    assert_same_rows(
        collect_rows(result_of(name)), REFERENCE_IMPLEMENTATIONS[name](data)
    )


def test_taxonomy_keywords_and_order_match_reference():
    for taxonomy, expected_keywords in (
        (BROAD, plain.BROAD_KEYWORDS),
        (MARKET, plain.MARKET_KEYWORDS),
    ):
        actual = [
            (sector, ", ".join(keywords))
            for sector, keywords in taxonomy.keywords.items()
        ]
        assert actual == list(expected_keywords.items())
