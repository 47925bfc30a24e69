"""A one-day-ahead forecast of each sector's sentiment index."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmood.functions.measures import net_index
from fundmood.operators.timeline import (
    WEEK_DAYS,
    net_index_over_window,
    sector_day_window,
)
from fundmood.sources.scratch import checkpoint

FORECAST_FROM = date(2024, 4, 1)

# The grid search over blend weights uses a step size of 1 / _WEIGHT_STEPS.
_WEIGHT_STEPS = 10


def forecast_sector_index(
    daily: DataFrame, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Forecast the index for each day from ``forecast_from`` onward, using only earlier data.

    The forecast is a weighted average of the previous-day, trailing-week and full-history indexes.
    A grid search picks the weights that minimize headline-weighted absolute error before
    ``forecast_from``. The grid includes both baselines (last value and historical mean).
    """
    previous = F.lag("net_index").over(
        Window.partitionBy("sector").orderBy("publish_day")
    )
    mean_index = F.zeroifnull(
        net_index_over_window(sector_day_window(Window.unboundedPreceding, -1))
    )
    features = checkpoint(
        daily.withColumn("net_index", net_index()).select(
            "sector",
            "publish_day",
            "headline_count",
            "net_index",
            F.zeroifnull(previous).alias("last_index"),
            mean_index.alias("mean_index"),
            F.coalesce(
                net_index_over_window(sector_day_window(-WEEK_DAYS, -1)), mean_index
            ).alias("week_index"),
        )
    )
    is_training = F.col("publish_day") < F.lit(forecast_from)
    day_weight = F.col("on_last")
    week_weight = F.col("on_week")
    error = F.abs(
        _blend_forecast(day_weight, week_weight) - F.col("net_index")
    ) * F.col("headline_count")
    best_fit = (
        features.filter(is_training)
        .withColumn("on_last", F.explode(F.sequence(F.lit(0), F.lit(_WEIGHT_STEPS))))
        .withColumn(
            "on_week", F.explode(F.sequence(F.lit(0), _WEIGHT_STEPS - day_weight))
        )
        .groupBy("on_last", "on_week")
        .agg(F.sum(error).alias("error"))
        .agg(F.min(F.struct("error", "on_last", "on_week")))
        .scalar()
    )
    blend = _blend_forecast(
        F.zeroifnull(best_fit["on_last"]), F.zeroifnull(best_fit["on_week"])
    )
    forecast = F.greatest(F.lit(-100.0), F.least(F.lit(100.0), blend))
    return (
        features.filter(~is_training)
        .withColumn("forecast", forecast)
        .drop("week_index")
    )


def _blend_forecast(day_weight: Column, week_weight: Column) -> Column:
    history_weight = _WEIGHT_STEPS - day_weight - week_weight
    weighted_recent = day_weight * F.col("last_index") + week_weight * F.col(
        "week_index"
    )
    return (weighted_recent + history_weight * F.col("mean_index")) / _WEIGHT_STEPS
