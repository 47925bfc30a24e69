"""Pure-Python reference implementations that share no code with the library or its SQL."""

from __future__ import annotations

import math
import re
import statistics
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import collect_rows

# Both taxonomies are duplicated here, in order of precedence, so tests catch a missing keyword.
BROAD_KEYWORDS = {
    "Technology": "tech, software, ai, artificial intelligence, cloud, cybersecurity,"
    " semiconductor, startup, machine learning, deep learning, saas, api",
    "Fintech": "fintech, payments, banking, crypto, blockchain, lending, insurtech, neobank, defi,"
    " bitcoin, investment, fund, capital, ipo",
    "Healthcare": "health, biotech, pharma, medical, clinical, drug, hospital, wellness, medtech,"
    " genomics",
    "Consumer & Retail": "retail, ecommerce, consumer, fashion, food, beverage, marketplace, d2c,"
    " brand",
    "Education": "edtech, education, learning, university, school, training, skills, upskilling,"
    " mooc",
    "CleanTech": "cleantech, climate, solar, renewable, energy, sustainability, ev, battery,"
    " carbon, green",
    "Media & Entertainment": "media, entertainment, gaming, streaming, content, music, film,"
    " podcast, creator, metaverse",
}
MARKET_KEYWORDS = {
    "software": "software, app, saas, code, developer, platform",
    "biotech": "biotech, genomics, crispr, therapeutics, bio",
    "mobile": "mobile, ios, android, smartphone, app",
    "web": "web, internet, website, online",
    "cleantech": "cleantech, solar, wind, climate, sustainability, green tech",
    "ecommerce": "ecommerce, retail, shop, marketplace, d2c",
    "medical": "medical, healthcare, healthtech, hospital, pharma",
    "enterprise": "enterprise, b2b, corporate, cloud, infrastructure",
}

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)


def read_rows(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [
        SimpleNamespace(**dict(zip(table.column_names, row)))
        for row in collect_rows(table)
    ]


def group_rows(rows: Iterable, *keys: str | Callable) -> dict[Hashable, list]:
    """Group rows by one or more attribute names, or by a single key function."""
    key_fn = keys[0] if callable(keys[0]) else attrgetter(*keys)
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return dict(groups)


def instant(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp with a zone into a naive UTC datetime, or None if invalid."""
    if not _TIMESTAMP_PATTERN.fullmatch(text or ""):
        return None
    try:
        return (
            datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
        )
    except ValueError:
        return None


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def tag(text: str | None, taxonomy: dict[str, str], fallback: str) -> str:
    lowercase_text = (text or "").lower()
    keywords = (
        (sector, k)
        for sector, keyword_csv in taxonomy.items()
        for k in keyword_csv.split(", ")
    )
    matching_sectors = (
        sector for sector, keyword in keywords if keyword in lowercase_text
    )
    return next(matching_sectors, fallback)


def safe_divide(a: float, b: float) -> float | None:
    return a / b if b else None


def net_count(rows: Sequence) -> int:
    return sum((row.label == "positive") - (row.label == "negative") for row in rows)


def net_index(rows: Sequence) -> float | None:
    return safe_divide(100 * net_count(rows), len(rows))


def index(rows: Sequence) -> tuple[float, str]:
    """Return the sentiment index of labelled rows and its Bullish, Bearish or Neutral label."""
    score = round(net_count(rows) / len(rows) * 100 * 100) / 100
    return score, "Bullish" if score > 5 else "Bearish" if score < -5 else "Neutral"


def mean_score(rows: Sequence) -> float:
    mean = Decimal(repr(math.fsum(row.score for row in rows) / len(rows)))
    return float(mean.quantize(Decimal("0.0001"), ROUND_HALF_UP))


def nearest_rank_percentile(sorted_values: Sequence[float], percent: int) -> float:
    return sorted_values[-(-len(sorted_values) * percent // 100) - 1]


def divergences(sentiment: Sequence[float], funding: Sequence[float]) -> list[tuple]:
    """Return both percent ranks, their difference and an emerging flag for each pair of values."""

    def percent_ranks(values: Sequence[float]) -> list[float]:
        return [
            sum(other < value for other in values) / max(len(values) - 1, 1)
            for value in values
        ]

    return [
        (a, b, a - b, a > 0.5 > b)
        for a, b in zip(percent_ranks(sentiment), percent_ranks(funding))
    ]


def pearson_correlation(xs: Sequence[float], ys: Sequence[float]) -> float | None:
    if len(xs) < 3 or len(set(xs)) == 1 or len(set(ys)) == 1:
        return None
    return statistics.correlation(xs, ys)


def average_ranks(values: Sequence[float]) -> list[float]:
    return [
        sum(other < value for other in values) + (values.count(value) + 1) / 2
        for value in values
    ]
