"""Lexicon maintenance: sentiment drivers, evaluation against reader ratings, and updates."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.measures import LABELS
from fundmood.functions.polarity import tokenize
from fundmood.functions.reshape import explode_rows
from fundmood.operators.lookup import Lookup
from fundmood.operators.ranks import top_per_group
from fundmood.operators.sectors import tag_title_sector
from fundmood.operators.sentiment import (
    classify_titles,
    label_sentiment,
    score_sentiment,
)
from fundmood.operators.terms import title_terms


def apply_lexicon_updates(lexicon: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each token's latest update: upsert it as a word, or delete it if valence is null."""
    latest_valence = F.max(F.struct("update_id", "valence"))["valence"]
    latest_updates = updates.groupBy("token").agg(
        F.lit("word").alias("kind"), latest_valence.alias("valence")
    )
    return lexicon.join(updates, "token", "left_anti").unionByName(
        latest_updates.dropna(subset="valence")
    )


def rescore(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Recompute scores and labels, keeping the previous ones as ``old_score`` and ``old_label``."""
    return label_sentiment(
        score_sentiment(_prefix_sentiment_columns(scored, "old"), lexicon)
    )


def score_changes(rescored: DataFrame) -> DataFrame:
    """Return the distinct titles whose score was changed by ``rescore``, with their row counts."""
    comparison_cols = ("old_score", "new_score", "old_label", "new_label")
    return (
        _prefix_sentiment_columns(rescored, "new")
        .filter(F.col("old_score") != F.col("new_score"))
        .groupBy("title", *comparison_cols)
        .agg(F.count("*").alias("headline_count"))
        .select("title", "headline_count", *comparison_cols)
    )


def sentiment_drivers(
    headlines: DataFrame, lexicon: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` positive and top ``k`` negative words per sector by total valence."""
    valences = lexicon.filter(F.col("kind") == "word").select("token", "valence")
    tokens = (
        tag_title_sector(headlines)
        .select("sector", F.explode(F.expr(tokenize("title"))).alias("token"))
        .withColumn("token", F.lower("token"))
    )
    weight = F.col("weight")
    token_weights = (
        Lookup(valences, "token")
        .join_onto(tokens, spread_by="sector")
        .groupBy("sector", "token", "valence")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("weight", F.round(F.col("occurrences") * F.col("valence"), 6))
        .filter(weight != 0)
        .withColumn("direction", F.when(weight > 0, "positive").otherwise("negative"))
    )
    group_cols = ["sector", "direction"]
    order_by = [F.abs(weight).desc(), "token"]
    return top_per_group(token_weights, group_cols, order_by, k, "driver_rank").select(
        *group_cols, "driver_rank", "token", "occurrences", "weight"
    )


def lexicon_vs_ratings(ratings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build the full confusion matrix of reader ratings against the lexicon's labels.

    On the diagonal, ``share_of_rated`` is recall and ``share_of_scored`` is precision.
    """
    valid_ratings = ratings.filter(
        F.isnotnull("title") & F.col("rated_label").isin(*LABELS)
    )
    cells = (
        {
            "rated_label": actual,
            "sentiment_label": predicted,
            "rating_count": F.count_if(
                (F.col("rated_label") == actual)
                & (F.col("sentiment_label") == predicted)
            ),
        }
        for actual, predicted in product(LABELS, repeat=2)
    )
    partition_cols = {
        "share_of_rated": "rated_label",
        "share_of_scored": "sentiment_label",
    }
    shares = {
        share_col: F.try_divide(
            "rating_count", F.sum("rating_count").over(Window.partitionBy(label_col))
        )
        for share_col, label_col in partition_cols.items()
    }
    return (
        classify_titles(valid_ratings, lexicon)
        .agg(explode_rows(cells))
        .withColumns(shares)
    )


def learn_word_polarity(
    ratings: DataFrame, lexicon: DataFrame, min_rows: int = 10
) -> DataFrame:
    """Return each frequent term's smoothed log odds of a positive rating and lexicon valence."""
    labels = ("positive", "negative")
    polar_ratings = ratings.filter(
        F.isnotnull("title") & F.col("rated_label").isin(*labels)
    )
    count_aggs = [
        F.count_if(F.col("rated_label") == label).alias(f"{label}_count")
        for label in labels
    ]
    label_totals = polar_ratings.agg(F.struct(*count_aggs)).scalar()
    positive_weight = (F.col("positive_count") + 1.0) * (
        label_totals["negative_count"] + 2
    )
    negative_weight = (F.col("negative_count") + 1.0) * (
        label_totals["positive_count"] + 2
    )
    valences = lexicon.selectExpr("token AS term", "valence AS lexicon_valence")
    return (
        polar_ratings.select("rated_label", F.explode(title_terms()).alias("term"))
        .groupBy("term")
        .agg(*count_aggs)
        .filter(F.col("positive_count") + F.col("negative_count") >= min_rows)
        .withColumn("polarity", F.log(positive_weight / negative_weight))
        .join(valences, "term", "left")
    )


def _prefix_sentiment_columns(scored: DataFrame, prefix: str) -> DataFrame:
    renames = {
        "sentiment_score": f"{prefix}_score",
        "sentiment_label": f"{prefix}_label",
    }
    return scored.withColumnsRenamed(renames)
