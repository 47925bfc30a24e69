"""A scorecard model for the probability that a seed-funded startup reaches Series A.

Each feature is binned, and a bin's weight is its smoothed log odds minus the overall log odds.
The model only needs counts, so all cross-validation folds are fitted in a single pass over the
records. It is stored as a human-readable table.
"""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.functions.reshape import explode_rows
from fundmood.functions.text import null_to_empty
from fundmood.operators.lookup import Lookup
from fundmood.sources.published import VersionedTable
from fundmood.sources.scratch import checkpoint

log = logging.getLogger(__name__)

FOLDS = 5
SEED_BINS_PER_DECADE = 4

# Smoothing pseudo-count that shrinks each bin's rate toward the overall rate.
PRIOR_RECORDS = 50

# Fold ID of the scorecard fitted on all records, which is used to score unseen data.
_FULL_MODEL_FOLD = FOLDS


def predict_series_a(funding: DataFrame, model_dir: str) -> DataFrame:
    """Return each seed-funded record's out-of-fold probability, with folds grouped by name.

    The scorecard fitted on all records is published under ``model_dir`` as ``model``, and the
    ROC AUC of the out-of-fold probabilities as ``metrics``.
    """
    spark = funding.sparkSession
    fold_key = F.coalesce("name", F.col("record_id").cast("string"))
    records = funding.filter(F.col("seed") > 0).withColumns(
        {
            "reached_a": F.zeroifnull("round_a") > 0,
            "fold": F.pmod(F.hash(fold_key), FOLDS),
        }
    )
    scorecards = Lookup(_fit_scorecards(records), "fold", "feature", "bin")
    scored = checkpoint(
        _apply_scorecard(scorecards, records).select(
            "record_id", "reached_a", "probability"
        )
    )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(
        scored.withColumn("label", F.col("reached_a").cast("double"))
    )
    log.info("Series A scorecard: area under the ROC curve %.4f", roc_auc)
    VersionedTable(spark, model_dir).replace_all(
        {
            "model": scorecards.table.filter(F.col("fold") == _FULL_MODEL_FOLD).drop(
                "fold"
            ),
            "metrics": spark.sql("SELECT :area AS roc_auc", {"area": roc_auc}),
        }
    )
    return scored


def score_new_records(funding: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``probability`` column using the saved scorecard. Unseen bins get zero weight."""
    model = VersionedTable(funding.sparkSession, model_dir).read("model")
    return _apply_scorecard(Lookup(model, "feature", "bin"), funding)


def _feature_bins() -> list[dict[str, Column]]:
    features = {
        "overall": F.lit(""),
        "seed": F.floor(F.log10("seed") * SEED_BINS_PER_DECADE),
        **{name: F.col(name) for name in ("sector", "country_code", "founded_year")},
    }
    return [
        {"feature": F.lit(name), "bin": null_to_empty(value.cast("string"))}
        for name, value in features.items()
    ]


def _fit_scorecards(records: DataFrame) -> DataFrame:
    """Fit the bin weights for each fold using the records from all other folds."""
    counts = checkpoint(
        records.select(
            F.col("fold").alias("own_fold"), "reached_a", explode_rows(_feature_bins())
        )
        .groupBy("own_fold", "feature", "bin")
        .agg(F.count("*").alias("rows"), F.count_if("reached_a").alias("hits"))
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(_FULL_MODEL_FOLD))))
        .filter(F.col("fold") != F.col("own_fold"))
        .groupBy("fold", "feature", "bin")
        .agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
    )
    positives = F.col("hits")
    total = F.col("rows")
    prior = F.col("prior")
    is_overall = F.col("feature") == "overall"
    priors = counts.filter(is_overall).select(
        "fold", ((positives + 1) / (total + 2)).alias("prior")
    )
    rate = (positives + PRIOR_RECORDS * prior) / (total + PRIOR_RECORDS)
    weight = F.when(is_overall, _log_odds(prior)).otherwise(
        _log_odds(rate) - _log_odds(prior)
    )
    with_priors = counts.join(
        F.broadcast(priors), "fold"
    )  # priors has one row per fold
    return with_priors.select("fold", "feature", "bin", weight.alias("weight"))


def _apply_scorecard(scorecard: Lookup, records: DataFrame) -> DataFrame:
    scored = records.withColumn("log_odds", F.lit(0.0))
    for bin_cols in _feature_bins():
        scored = (
            scorecard.join_onto(
                scored.withColumns(bin_cols), spread_by="record_id", how="left"
            )
            .withColumn("log_odds", F.col("log_odds") + F.zeroifnull("weight"))
            .drop("weight")
        )
    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    return scored.select(*records.columns, probability.alias("probability"))


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
