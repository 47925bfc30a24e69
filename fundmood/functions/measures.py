"""Column expressions for report metrics.

The sentiment metrics expect pre-aggregated headlines with the additive columns
``headline_count``, ``positive_count``, ``negative_count`` and ``score_sum``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("positive", "neutral", "negative")

# Magnitude thresholds for a non-neutral label: inclusive for scores, exclusive for the index.
SCORE_THRESHOLD = 0.05
INDEX_THRESHOLD = 5

# Relative tolerance below which differences between means count as floating-point error.
_ROUNDING_TOLERANCE = 1e-13


def safe_ratio(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` if ``count`` is positive, otherwise 0."""
    return F.when(count > 0, amount / count).otherwise(0.0)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Equivalent fractions produce identical results.
    """
    return F.try_divide(part * 100.0, total)


def log_funding(amount: Column) -> Column:
    """Return the base-10 logarithm of ``amount`` if it is positive, otherwise 0."""
    return F.when(amount > 0, F.log10(amount)).otherwise(0.0)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by rounding the scaled value half to even; normalize -0.0."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def sentiment_label(score: Column, threshold: float = SCORE_THRESHOLD) -> Column:
    """Label a score ``positive``, ``neutral`` or ``negative``; the threshold is not neutral."""
    float_score = score.cast("float")
    float_threshold = F.lit(threshold).cast("float")
    label = F.when(float_score >= float_threshold, "positive").when(
        float_score <= -float_threshold, "negative"
    )
    return label.otherwise("neutral")


def net_count() -> Column:
    """Return the positive headline count minus the negative headline count."""
    return F.col("positive_count") - F.col("negative_count")


def net_index() -> Column:
    """Return the net count as an unrounded percentage of headlines, or null if there are none."""
    return percent(net_count(), F.col("headline_count")).alias("net_index")


def isi_score() -> Column:
    """Return the investor sentiment index: net percentage to two decimals; 0 if no headlines."""
    net_ratio = safe_ratio(net_count(), F.col("headline_count"))
    return round_half_even(net_ratio * 100, 2).alias("isi_score")


def avg_score() -> Column:
    """Return the mean score rounded to four decimals, or null if there are no headlines."""
    return F.round(F.try_divide("score_sum", "headline_count"), 4).alias("avg_score")


def index_label(index: Column) -> Column:
    """Label an index ``Bullish``, ``Neutral`` or ``Bearish``; the threshold itself is neutral."""
    trend = F.when(index > INDEX_THRESHOLD, "Bullish").when(
        index < -INDEX_THRESHOLD, "Bearish"
    )
    return trend.otherwise("Neutral").alias("isi_label")


def index_tone(index: Column) -> Column:
    """Return a tone label based on the sign of the index."""
    tone = F.when(index > 0, "slightly positive").when(index < 0, "slightly negative")
    return tone.otherwise("neutral").alias("tone")


def correlation(x: Column, y: Column, min_points: int = 3) -> Column:
    """Return Pearson's r as an aggregate; null with too few rows or a constant column."""

    def has_variance(col: Column) -> Column:
        return F.max(col) - F.min(col) > F.max(F.abs(col)) * _ROUNDING_TOLERANCE

    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = (F.count("*") >= min_points) & has_variance(x) & has_variance(y)
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
