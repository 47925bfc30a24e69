"""Headline sentiment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmood.operators import lexicon, macro, mood, outlets, timeline, titles
from fundmood.operators.sentiment import score_with_full_rules
from fundmood.plans.inputs import Inputs


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's sentiment score, from -1 to 1."""
    return Inputs(spark, data_dir).scored.select(
        "fetch_id", "pos", "title", "sentiment_score"
    )


def score_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score headlines with the lexicon in ``data_dir`` plus idiom, special-word and emoji rules."""
    inputs = Inputs(spark, data_dir)
    return score_with_full_rules(
        inputs.texts.select("fetch_id", "pos", "title"), inputs.lexicon
    )


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's sentiment score and label."""
    scored_df = Inputs(spark, data_dir).scored
    return scored_df.select("fetch_id", "pos", "sentiment_score", "sentiment_label")


def total_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed headlines, which map one-to-one to rows of the scored table."""
    return mood.total_headlines(Inputs(spark, data_dir).headlines)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline count, mean score and share for each sentiment label."""
    return mood.sentiment_share(
        mood.sentiment_distribution(Inputs(spark, data_dir).scored)
    )


def sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the investor sentiment index over all headlines."""
    return mood.sentiment_index(
        mood.sentiment_distribution(Inputs(spark, data_dir).scored)
    )


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three sentiment labels into columns and add their dashboard card text."""
    return mood.sentiment_breakdown(
        mood.sentiment_distribution(Inputs(spark, data_dir).scored)
    )


def sector_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline count, mean score and sentiment index for each news sector."""
    inputs = Inputs(spark, data_dir)
    return mood.sector_sentiment(inputs.scored, inputs.crosswalk)


def index_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative sentiment index as of each dashboard refresh."""
    return timeline.index_by_refresh(Inputs(spark, data_dir).scored)


def sector_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's daily index, rolling seven-day index and week-over-week change."""
    return timeline.sector_momentum(
        timeline.daily_sector_counts(Inputs(spark, data_dir).scored)
    )


def index_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sector's runs of consecutive bullish, neutral or bearish days."""
    return timeline.index_regimes(
        timeline.daily_sector_counts(Inputs(spark, data_dir).scored)
    )


def coverage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually high headline volume for each sector."""
    return timeline.coverage_spikes(
        timeline.daily_sector_counts(Inputs(spark, data_dir).scored)
    )


def index_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily index to the latest interest rate and CPI available as of that day."""
    inputs = Inputs(spark, data_dir)
    return macro.index_with_macro(inputs.scored, inputs.macro)


def source_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outlet's net sentiment and its effect on the overall index."""
    inputs = Inputs(spark, data_dir)
    return outlets.source_sentiment(inputs.headlines, inputs.lexicon)


def repeat_effect_on_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the index before and after deduplicating refetched and syndicated headlines."""
    inputs = Inputs(spark, data_dir)
    return outlets.repeat_effect_on_index(inputs.headlines, inputs.lexicon)


def extreme_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative titles per sector and week."""
    inputs = Inputs(spark, data_dir)
    return titles.extreme_headlines(inputs.headlines, inputs.lexicon)


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's top positive and negative lexicon words by total weight."""
    inputs = Inputs(spark, data_dir)
    return lexicon.sentiment_drivers(inputs.texts, inputs.lexicon)


def lexicon_vs_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of lexicon labels against reader ratings."""
    inputs = Inputs(spark, data_dir)
    return lexicon.lexicon_vs_ratings(inputs.ratings, inputs.lexicon)


def learn_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word polarity from reader ratings and include the lexicon valence for comparison."""
    inputs = Inputs(spark, data_dir)
    return lexicon.learn_word_polarity(inputs.ratings, inputs.lexicon)
