"""Configuration shared by the named queries and the corpus pipeline: folds, inputs and weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.llm.language_id import fit_language_filters, identify_language
from fundmood.llm.mixing import assign_cyclic_weights, plan_mix
from fundmood.llm.quality import fit_quality_model, score_quality

# (number of folds, index of the held-out fold) for each model.
QUALITY_FOLD = (3, 1)
LANGUAGE_FOLD = (4, 2)
LIKELIHOOD_FOLD = (10, 0)

MIN_QUALITY = 0.5
MIN_LANGUAGE_SCORE = 0.2

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_COPIES = 2


def held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_score`` from a model trained on the labels outside ``QUALITY_FOLD``.

    The only metadata feature is ``size_class``, the log2 bucket of the text length. Source and
    language are excluded because the model would otherwise score a text by its origin.
    """
    bucketed_docs = docs.withColumn(
        "size_class", F.floor(F.log2(F.zeroifnull(F.length("text")) + 1))
    )
    model = fit_quality_model(
        bucketed_docs, labels.filter(~held_out(*QUALITY_FOLD)), ["size_class"]
    )
    return score_quality(bucketed_docs, model)


def with_language(docs: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` from a model trained on rows outside ``LANGUAGE_FOLD``."""
    return identify_language(
        docs, fit_language_filters(docs.filter(~held_out(*LANGUAGE_FOLD)))
    )


def with_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan the source mix. Within a source, longer texts get a slightly higher sampling weight."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return plan_mix(docs, weights, BUDGET_SHARE, MAX_COPIES, F.log1p(F.length("text")))
