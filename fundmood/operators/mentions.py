"""Match headlines to the funded startups they mention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.functions.measures import correlation, net_index
from fundmood.functions.text import fingerprint, name_key, words
from fundmood.operators.divergence import with_divergence
from fundmood.operators.funding import country_rollup, funding_by_sector_country
from fundmood.operators.lookup import Lookup
from fundmood.operators.mood import COUNT_COLUMNS, label_counts
from fundmood.operators.ranks import mean_rank, percent_rank, with_positions
from fundmood.operators.sentiment import classify_titles
from fundmood.sources.scratch import checkpoint


class NameIndex:
    """Matches names against word n-grams in titles using two equi-joins.

    The first join looks up, for each word, the lengths of the names that start with it. Only
    those candidate n-grams are extracted and joined to the names, so the cost does not grow with
    the number of names sharing a first word, and names of any length are supported.

    In every method, ``titles`` must be a DataFrame of distinct rows with a ``title`` column.
    """

    def __init__(self, names: DataFrame):
        """Index ``names`` by ``name_key``. Its other columns are included in each match."""
        self._names = Lookup(names, "name_key")
        name_tokens = F.split("name_key", " ")
        prefixes = self._names.table.filter(F.col("name_key") != "").select(
            F.xxhash64(name_tokens[0]).alias("opening"),
            F.size(name_tokens).alias("length"),
        )
        self._openings = Lookup(prefixes.distinct(), "opening")

    def find(self, titles: DataFrame) -> DataFrame:
        """Return one row per input row and matched name, replacing ``title`` with ``title_id``."""
        ngrams = self._phrases(titles)
        if not self._names.is_small:
            ngrams = checkpoint(
                ngrams
            )  # Read twice: for hot key detection and for the join
        return self._names.join_onto(ngrams, spread_by="title_id")

    def summarize(
        self, titles: DataFrame, *aggregates: Column, per: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate the rows that mention each name.

        Aggregating before the join reduces a hot name to one row per group, which avoids skew.
        """
        aggregated = self._phrases(titles).groupBy("name_key", *per).agg(*aggregates)
        return self._names.join_onto(aggregated, spread_by=None)

    def _phrases(self, titles: DataFrame) -> DataFrame:
        """Extract each row's distinct n-grams that match a name's first word and word count."""
        passthrough_cols = ["title_id", *titles.drop("title").columns]
        if self._openings.is_small:
            prefix_matches = self._openings_in(
                titles.withColumn("title_id", fingerprint("title"))
            )
            ngram = _ngram_at(F.col("place"), F.col("length"))
            return prefix_matches.select(
                *passthrough_cols, ngram.alias("name_key")
            ).distinct()

        # Shuffle just three numbers per word, then join only the matches back to their titles.
        titles_with_id = checkpoint(
            titles.withColumn("title_id", F.monotonically_increasing_id())
        )
        candidate_spans = (
            self._openings_in(titles_with_id)
            .groupBy("title_id")
            .agg(F.collect_list(F.struct("place", "length")).alias("hits"))
        )
        ngrams = F.transform(
            "hits", lambda span: _ngram_at(span["place"], span["length"])
        )
        return (
            titles_with_id.join(candidate_spans, "title_id")
            .withColumn("words", words("title"))
            .select(
                *passthrough_cols, F.explode(F.array_distinct(ngrams)).alias("name_key")
            )
        )

    def _openings_in(self, titles: DataFrame) -> DataFrame:
        """Return one row per candidate name span (``place``, ``length``) in a title's ``words``."""
        tokens = (
            titles.withColumn("words", words("title"))
            .select("*", F.posexplode_outer("words").alias("place", "word"))
            .withColumn("opening", F.xxhash64("word"))
        )
        return self._openings.join_onto(tokens, spread_by="title_id")


def with_name_key(funding: DataFrame) -> DataFrame:
    """Add the ``name_key`` join key. Names with no words get a null or empty key and no matches."""
    return funding.withColumn("name_key", name_key("name"))


def startup_mentions(
    funding: DataFrame, headlines: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute headline counts and sentiment for every startup mentioned in a headline."""
    names = (
        with_name_key(funding)
        .groupBy("name_key")
        .agg(
            F.count("*").alias("record_count"),
            F.max("funding_total_usd").alias("funding"),
        )
    )
    return _aggregate_mentions(names, headlines, lexicon)


def emerging_startups(
    mentions: DataFrame, min_headlines: int = 5, per: Sequence[str] = ()
) -> DataFrame:
    """Rank ``startup_mentions`` rows by sentiment percentile minus funding percentile."""
    eligible = mentions.filter(
        (F.col("headline_count") >= min_headlines) & (F.col("funding") > 0)
    )
    startups = eligible.select(
        *per, "name_key", "funding", "headline_count", "net_index"
    )
    positions = with_positions(
        startups, ["net_index", "funding"], row_id="name_key", by=per
    )
    ranked = with_divergence(
        positions, percent_rank("net_index"), percent_rank("funding")
    )
    return ranked.drop("net_index_position", "funding_position")


def country_sentiment(
    funding: DataFrame, headlines: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return each country's funding and the sentiment of headlines that mention its startups."""
    names = (
        with_name_key(funding.filter(F.col("country_code") != ""))
        .groupBy("name_key")
        .agg(F.collect_set("country_code").alias("countries"))
    )
    sentiment_counts = (
        NameIndex(names)
        .find(_label_distinct_titles(headlines, lexicon))
        .groupBy("title_id", "count", "sentiment_label")
        .agg(F.flatten(F.collect_list("countries")).alias("countries"))
        .withColumn("country_code", F.explode(F.array_distinct("countries")))
        .groupBy("country_code")
        .agg(*label_counts("count"))
    )
    country_funding = country_rollup(funding_by_sector_country(funding))
    return country_funding.join(sentiment_counts, "country_code", "left").select(
        "country_code",
        "total_funding",
        F.zeroifnull("headline_count").alias("headline_count"),
        net_index(),
    )


def funding_sentiment_correlation(
    funding: DataFrame, headlines: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Correlate startup funding with sentiment and with headline volume, per sector."""
    funded = funding.filter(
        F.col("sector").isNotNull() & (F.col("funding_total_usd") > 0)
    )
    names = (
        with_name_key(funded)
        .groupBy("name_key", "sector")
        .agg(F.max("funding_total_usd").alias("funding"))
    )
    ranked_mentions = with_positions(
        _aggregate_mentions(names, headlines, lexicon),
        measures=["funding", "headline_count"],
        row_id="name_key",
        by=["sector"],
    )
    return ranked_mentions.groupBy("sector").agg(
        F.count("*").alias("startup_count"),
        correlation(F.log10("funding"), F.col("net_index")).alias("sentiment_corr"),
        correlation(mean_rank("funding"), mean_rank("headline_count")).alias(
            "coverage_corr"
        ),
    )


def _ngram_at(offset: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", offset + 1, length), " ")


def _label_distinct_titles(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicate, count and label titles so that each is scored and searched only once."""
    titles = classify_titles(headlines.groupBy("title").count(), lexicon)
    return titles.select("title", "count", "sentiment_label")


def _aggregate_mentions(
    names: DataFrame, headlines: DataFrame, lexicon: DataFrame
) -> DataFrame:
    titles = _label_distinct_titles(headlines, lexicon)
    counts = NameIndex(names).summarize(titles, *label_counts("count"))
    return counts.select(*names.columns, *COUNT_COLUMNS, net_index())
