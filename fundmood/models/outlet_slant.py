"""Sector sentiment adjusted for news source bias."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.taxonomy import MARKET
from fundmood.functions.text import null_to_empty
from fundmood.operators.mood import aggregate_sentiment
from fundmood.sources.scratch import checkpoint

RIDGE_PENALTY = 10.0

_SECTORS = [*MARKET.keywords, MARKET.fallback]


def compute_source_adjusted_sentiment(
    scored: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate source and market sector effects on the sentiment score with ridge regression.

    Given the sector effects, each source effect has a closed-form solution. Substituting it leaves
    one equation per sector, whose coefficients Spark aggregates over any number of sources, so the
    solution is exact and needs no iteration.
    """
    stats = checkpoint(
        aggregate_sentiment(scored, null_to_empty("source").alias("source"), "sector")
    )
    count = F.col("headline_count")
    mean = stats.agg(F.try_divide(F.sum("score_sum"), F.sum(count))).first()[0] or 0.0
    stats = stats.withColumn("excess", F.col("score_sum") - count * mean)

    effect_map = F.map_from_arrays(
        F.lit(_SECTORS), F.lit(_solve_sector_effects(stats, penalty))
    )
    sector_effect = F.element_at(effect_map, F.col("sector"))
    source_effect = F.sum(F.col("excess") - count * sector_effect) / (
        F.sum(count) + penalty
    )

    def summarize_factor(name: str, effect: Column) -> DataFrame:
        levels = stats.groupBy(
            F.lit(name).alias("factor"), F.col(name).alias("factor_value")
        )
        return levels.agg(
            F.sum(count).alias("headline_count"),
            F.lit(mean).alias("overall_mean"),
            effect.alias("effect"),
        )

    return summarize_factor("source", source_effect).union(
        summarize_factor("sector", F.max(sector_effect))
    )


def _solve_sector_effects(stats: DataFrame, penalty: float) -> Sequence[float]:
    count = F.col("headline_count")
    source_window = Window.partitionBy("source")
    leverage = count / (F.sum(count).over(source_window) + penalty)
    coefficients = {}
    for i, sector in enumerate(_SECTORS):
        sector_count = F.when(F.col("sector") == sector, count).otherwise(0)
        coefficients[f"a{i}"] = sector_count - leverage * F.sum(sector_count).over(
            source_window
        )
    coefficients["b"] = F.col("excess") - leverage * F.sum("excess").over(source_window)
    equations = stats.withColumns(coefficients).groupBy("sector").sum(*coefficients)

    system = np.zeros((len(_SECTORS), len(coefficients)))
    for sector, *sums in equations.take(len(_SECTORS) + 1):
        system[_SECTORS.index(sector)] = sums
    return np.linalg.solve(
        system[:, :-1] + penalty * np.eye(len(_SECTORS)), system[:, -1]
    ).tolist()
