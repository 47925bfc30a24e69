"""Backtest whether the news-based emerging signal predicts later funding."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.functions.measures import net_index, percent
from fundmood.functions.reshape import explode_rows
from fundmood.functions.times import fixed_or_current_timestamp, parse_iso_timestamp
from fundmood.operators.deliveries import PRECEDENCE
from fundmood.operators.mentions import NameIndex, emerging_startups, with_name_key
from fundmood.operators.mood import label_counts
from fundmood.operators.sentiment import classify_titles
from fundmood.sources.scratch import checkpoint

HORIZON = timedelta(days=28)


def backtest_emerging_signal(
    funding: DataFrame,
    records: DataFrame,
    headlines: DataFrame,
    lexicon: DataFrame,
    cutoffs: Sequence[date],
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Count the startups that raised money within the horizon, per cut-off day and ``signal``.

    A signal uses only the delivered ``records`` and the headlines from before the cut-off day.
    It is ``emerging`` or ``covered`` for startups in ``emerging_startups``, and ``quiet`` for
    all other funded ones. Each input is read once, regardless of the number of cut-offs.
    """
    days = sorted(set(cutoffs))
    if not days:
        raise ValueError("give at least one cut-off")
    startups = checkpoint(_funding_at_cutoffs(funding, records, days, horizon))
    coverage = _coverage_before_cutoffs(startups, headlines, lexicon, days)
    flagged = emerging_startups(coverage, per=["cutoff_day"])

    join_keys = ["cutoff_day", "name_key"]
    signal = F.when(F.col("emerging"), "emerging").when(~F.col("emerging"), "covered")
    amount_raised = F.when(F.col("gain") > 0, F.col("gain"))
    return (
        startups.join(flagged.select(*join_keys, "emerging"), join_keys, "left")
        .groupBy("cutoff_day", signal.otherwise("quiet").alias("signal"))
        .agg(
            F.count("*").alias("startup_count"),
            F.count(amount_raised).alias("raised_count"),
            F.zeroifnull(F.sum(amount_raised)).alias("raised_usd"),
        )
        .withColumn(
            "raised_pct", percent(F.col("raised_count"), F.col("startup_count"))
        )
    )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def _funding_at_cutoffs(
    funding: DataFrame, records: DataFrame, days: Sequence[date], horizon: timedelta
) -> DataFrame:
    """Return each startup's positive ``funding`` per ``cutoff_day`` and its ``gain`` over the horizon."""
    as_of_times = sorted(
        {
            _start_of_day(day) + offset
            for day in days
            for offset in (timedelta(), horizon)
        }
    )
    funding_cols = {as_of: f"funding_{i}" for i, as_of in enumerate(as_of_times)}

    # Stored rows have null precedence, so delivered records take priority, then the largest amount.
    sort_key = F.struct(*PRECEDENCE, "funding_total_usd")

    def funding_as_of(as_of: datetime) -> Column:
        is_known = F.isnull("delivered_at") | (
            F.col("delivered_at") < fixed_or_current_timestamp(as_of)
        )
        return F.max(F.when(is_known, sort_key))["funding_total_usd"]

    def build_cutoff_row(day: date) -> dict[str, object]:
        before, after = (
            F.col(funding_cols[_start_of_day(day) + offset])
            for offset in (timedelta(), horizon)
        )
        return {"cutoff_day": day, "funding": before, "gain": after - before}

    by_name = (
        records.unionByName(
            funding.select("name", "funding_total_usd"), allowMissingColumns=True
        )
        .groupBy("name")
        .agg(
            *(
                funding_as_of(as_of).alias(column)
                for as_of, column in funding_cols.items()
            )
        )
    )
    return (
        with_name_key(by_name)
        .filter(F.col("name_key") != "")
        .groupBy("name_key")
        .agg(*(F.max(column).alias(column) for column in funding_cols.values()))
        .select("name_key", explode_rows(map(build_cutoff_row, days)))
        .filter(F.col("funding") > 0)
    )


def _coverage_before_cutoffs(
    startups: DataFrame, headlines: DataFrame, lexicon: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Join startups to the counts and ``net_index`` of their mentions before each cut-off day."""
    ingested_at = parse_iso_timestamp("ingested_at")
    counts = F.array(
        *(
            F.count_if(ingested_at < fixed_or_current_timestamp(_start_of_day(day)))
            for day in days
        )
    )
    titles = classify_titles(
        headlines.groupBy("title").agg(counts.alias("counts")), lexicon
    )
    cutoff_rows = (
        {"cutoff_day": day, "count": F.col("counts")[i]} for i, day in enumerate(days)
    )
    title_counts = titles.select(
        "title", "sentiment_label", explode_rows(cutoff_rows)
    ).filter(F.col("count") > 0)
    name_index = NameIndex(startups.select("name_key").distinct())
    mentions = name_index.summarize(
        title_counts, *label_counts("count"), per=["cutoff_day"]
    )
    return startups.join(mentions, ["cutoff_day", "name_key"]).withColumn(
        "net_index", net_index()
    )
