"""Sentiment and latency by news outlet, and the effect of duplicate titles on the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.functions.measures import (
    index_label,
    isi_score,
    net_count,
    net_index,
    percent,
)
from fundmood.functions.reshape import explode_rows
from fundmood.functions.text import fingerprint, null_to_empty
from fundmood.functions.times import (
    MICROS_PER_SECOND,
    REFRESH_SECONDS,
    parse_iso_timestamp,
)
from fundmood.operators.lookup import Lookup
from fundmood.operators.mood import label_counts
from fundmood.operators.ranks import value_at_percentile, value_positions
from fundmood.operators.sentiment import classify_titles
from fundmood.operators.titles import usable_titles
from fundmood.sources.scratch import checkpoint

ALL_SECTORS = "all"


def source_sentiment(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each outlet's volume and sentiment index, plus the leave-one-out index."""
    title_counts = headlines.groupBy(
        null_to_empty("source").alias("source"), "title"
    ).count()
    outlet_counts = checkpoint(
        classify_titles(title_counts, lexicon)
        .groupBy("source")
        .agg(*label_counts("count"), F.count("title").alias("title_count"))
    )
    totals_agg = F.struct(
        F.sum("headline_count").alias("rows"), F.sum(net_count()).alias("net")
    )
    totals = outlet_counts.agg(totals_agg).scalar()
    headline_count = F.col("headline_count")
    return outlet_counts.select(
        "source",
        "headline_count",
        "title_count",
        percent(headline_count, totals["rows"]).alias("share_pct"),
        net_index(),
        percent(totals["net"] - net_count(), totals["rows"] - headline_count).alias(
            "index_without"
        ),
    )


def repeat_effect_on_index(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the index over all rows, distinct (source, title) pairs, and distinct titles."""
    title_counts = (
        headlines.groupBy(
            null_to_empty("source"), null_to_empty("title").alias("title")
        )
        .count()
        .groupBy("title")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("source_titles"))
    )
    counts = (
        classify_titles(title_counts, lexicon)
        .groupBy("sector", "sentiment_label")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("source_titles").alias("source_titles"),
            F.count("*").alias("titles"),
        )
    )
    count_bases = ("rows", "source_titles", "titles")
    expanded_counts = counts.withColumn(
        "sector", F.explode(F.array("sector", F.lit(ALL_SECTORS)))
    )
    all_sectors_row = headlines.sparkSession.sql(
        "SELECT :name AS sector", {"name": ALL_SECTORS}
    )
    index = isi_score()
    return (
        expanded_counts.unionByName(all_sectors_row, allowMissingColumns=True)
        .select(
            "*",
            explode_rows(
                {"basis": basis, "weight": F.col(basis)} for basis in count_bases
            ),
        )
        .groupBy("basis", "sector")
        .agg(*label_counts("weight"))
        .select("basis", "sector", "headline_count", index, index_label(index))
    )


def fetch_freshness(headlines: DataFrame) -> DataFrame:
    """Summarize ingestion lag per outlet, in seconds from publication to first fetch."""
    fetches = headlines.filter(F.col("url") != "").select(
        null_to_empty("source").alias("source"),
        "url",
        F.unix_micros(parse_iso_timestamp("published_at")).alias("published"),
        F.unix_micros(parse_iso_timestamp("ingested_at")).alias("ingested"),
    )
    has_timestamps = F.isnotnull("published") & F.isnotnull("ingested")
    earliest = {
        name: F.min(F.when(has_timestamps, F.col(name)))
        for name in ("published", "ingested")
    }
    lags = (
        fetches.groupBy("source", "url")
        .agg(
            ((earliest["ingested"] - earliest["published"]) / MICROS_PER_SECOND).alias(
                "lag"
            )
        )
        .dropna(subset="lag")
    )
    late_count = F.when(F.col("lag") > REFRESH_SECONDS, F.col("ties")).otherwise(0)
    return (
        value_positions(lags, "lag", ["source"])
        .groupBy("source")
        .agg(
            F.sum("ties").alias("article_count"),
            F.sum(late_count).alias("late_count"),
            value_at_percentile("lag", 50).alias("median_lag"),
            value_at_percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def outlet_scoops(headlines: DataFrame) -> DataFrame:
    """For titles shared across outlets, report how often each outlet was first and its mean delay.

    This distinguishes outlets that break news from those that republish it.
    """
    outlet_titles = checkpoint(
        usable_titles(headlines)
        .groupBy(
            fingerprint("title").alias("title_id"),
            null_to_empty("source").alias("source"),
        )
        .agg(
            F.min(F.unix_micros(parse_iso_timestamp("published_at"))).alias("published")
        )
        .dropna(subset="published")
    )
    shared_titles = (
        outlet_titles.groupBy("title_id")
        .agg(F.min("published").alias("broke"), F.count("*").alias("outlets"))
        .filter(F.col("outlets") > 1)
        .drop("outlets")
    )
    delay_seconds = (F.col("published") - F.col("broke")) / MICROS_PER_SECOND
    return (
        Lookup(shared_titles, "title_id")
        .join_onto(outlet_titles, spread_by="source")
        .groupBy("source")
        .agg(
            F.count("*").alias("shared_titles"),
            F.count_if(delay_seconds == 0).alias("first_count"),
            F.avg(delay_seconds).alias("mean_delay"),
        )
    )
