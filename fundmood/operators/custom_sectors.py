"""Sector tags from a user's own table of keywords, too many for one CASE expression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fundmood.functions.taxonomy import MARKET
from fundmood.functions.text import fingerprint
from fundmood.operators.lookup import Lookup

# Up to this many keyword rows and bytes are broadcast as one automaton; more are joined.
MAX_BROADCAST_KEYWORDS = 500_000
MAX_BROADCAST_BYTES = 16 * 2**20

_MATCH_TYPE = "sector string, keyword string, sectors_matched int"


def tag_custom_sector(
    headlines: DataFrame,
    keywords: DataFrame,
    max_broadcast: int = MAX_BROADCAST_KEYWORDS,
) -> DataFrame:
    """Add the winning ``sector`` and ``keyword``, and the number of ``sectors_matched``.

    A keyword matches as a substring of the title, both lower-cased. The lowest priority wins,
    then the first sector, then the first keyword.
    """
    rules = keywords.where(F.col("keyword") != "").select(
        "priority", "sector", F.lower("keyword").alias("keyword")
    )
    text_bytes = F.sum(F.octet_length(F.concat_ws("", "sector", "keyword")))
    count, size = rules.agg(F.count("*"), text_bytes).first()
    if 0 < count <= max_broadcast and size <= MAX_BROADCAST_BYTES:
        matched = _match_by_automaton(headlines, rules.take(count))
    else:
        matched = _match_by_join(headlines, rules)
    return matched.withColumns(
        {
            "sector": F.coalesce("match.sector", F.lit(MARKET.fallback)),
            "keyword": F.col("match.keyword"),
            "sectors_matched": F.zeroifnull("match.sectors_matched"),
        }
    ).drop("match")


def _match_by_automaton(headlines: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Find all keywords in one pass over each title, which no built-in function can do."""
    by_keyword = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, set()).add(tuple(rule))
    shared = headlines.sparkSession.sparkContext.broadcast(by_keyword)

    @F.pandas_udf(_MATCH_TYPE)
    def best_match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for keyword, its_rules in shared.value.items():
            automaton.add_word(keyword, its_rules)
        automaton.make_automaton()

        def match(text: str) -> tuple[str | None, str | None, int]:
            found = [
                rule for _, its_rules in automaton.iter(text) for rule in its_rules
            ]
            _, sector, keyword = min(found, default=(None, None, None))
            return sector, keyword, len({rule[1] for rule in found})

        for texts in batches:
            yield pd.DataFrame(
                map(match, texts), columns=["sector", "keyword", "sectors_matched"]
            )

    return headlines.withColumn("match", best_match(MARKET.text()))


def _match_by_join(headlines: DataFrame, rules: DataFrame) -> DataFrame:
    """Join the keywords with every substring that is as long as one of them."""
    lengths = rules.agg(F.collect_set(F.length("keyword"))).scalar()
    substrings = (
        headlines.select(MARKET.text().alias("text"))
        .distinct()
        .withColumn("text_id", fingerprint("text"))
        .withColumn("width", F.explode(lengths))
        .withColumn("starts", F.length("text") - F.col("width") + 1)
        .where(F.col("starts") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), "starts")))
        .select("text_id", F.substr("text", "start", "width").alias("keyword"))
    )
    winner = F.min(F.struct("priority", "sector", "keyword"))
    match = F.struct(
        winner["sector"].alias("sector"),
        winner["keyword"].alias("keyword"),
        F.count_distinct("sector").cast("int").alias("sectors_matched"),
    )
    matches = (
        Lookup(rules.distinct(), "keyword")
        .join_onto(substrings, spread_by="text_id")
        .groupBy("text_id")
        .agg(match.alias("match"))
    )
    rows = headlines.withColumn("text_id", fingerprint(MARKET.text()))
    joined = Lookup(matches, "text_id").join_onto(rows, spread_by="text_id", how="left")
    return joined.drop("text_id")
