"""Low-cost approximate aggregates from mergeable sketches and samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.functions.measures import net_index
from fundmood.functions.reshape import explode_rows
from fundmood.functions.times import publish_day
from fundmood.operators.funding import Selection, is_selected, valid_funding
from fundmood.operators.mood import aggregate_sentiment
from fundmood.operators.ranks import top_per_group
from fundmood.operators.sectors import tag_title_sector
from fundmood.operators.sentiment import label_sentiment, score_sentiment
from fundmood.operators.timeline import WEEK_DAYS, sector_day_window
from fundmood.schemas import STAGES
from fundmood.sources.scratch import checkpoint

# 2**14 HyperLogLog registers: 16 kB per sketch at most, and a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (25, 50, 75, 90, 99)


def startup_sketches(funding: DataFrame) -> DataFrame:
    """Build an HLL sketch of names per sector and country. Unlike distinct counts, sketches merge."""
    grouped = valid_funding(funding).groupBy("sector", "country_code")
    return grouped.agg(
        F.count("*").alias("record_count"), _hll_sketch("name").alias("names")
    )


def estimate_startups(
    sketches: DataFrame, sectors: Selection = None, selection_name: str = "default"
) -> DataFrame:
    """Estimate distinct startups per sector, per country and in a selection, using only sketches."""

    def estimate_at_grain(
        grain: str, df: DataFrame, item: Column, *group_cols: str
    ) -> DataFrame:
        merged = df.groupBy(*group_cols).agg(
            F.zeroifnull(F.sum("record_count")).alias("record_count"),
            _estimate_cardinality(F.hll_union_agg("names")).alias("startup_estimate"),
        )
        return merged.select(
            F.lit(grain).alias("grain"),
            item.alias("item"),
            "record_count",
            "startup_estimate",
        )

    return (
        estimate_at_grain("sector", sketches, F.col("sector"), "sector")
        .union(
            estimate_at_grain(
                "country", sketches, F.col("country_code"), "country_code"
            )
        )
        .union(
            estimate_at_grain(
                "selection",
                sketches.filter(is_selected(sectors)),
                F.lit(selection_name),
            )
        )
    )


def approx_funding_quantiles(
    funding: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the amounts raised per sector and stage."""
    amounts = funding.filter(F.isnotnull("sector")).select(
        "sector",
        explode_rows(
            {"stage": stage, "amount": F.col(c)} for stage, c in STAGES.items()
        ),
    )
    quantiles = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_rows = (
        {"percentile_no": p, "round_count": F.count("*"), "amount": quantiles[i]}
        for i, p in enumerate(percentiles)
    )
    funded_rounds = amounts.filter(F.col("amount") > 0)
    return funded_rounds.groupBy("sector", "stage").agg(explode_rows(percentile_rows))


def approx_distinct_titles(headlines: DataFrame) -> DataFrame:
    """Estimate distinct titles per sector for each day and for the week ending that day."""
    daily = (
        tag_title_sector(headlines.filter(F.isnotnull("title")))
        .groupBy("sector", publish_day().alias("publish_day"))
        .agg(F.count("*").alias("headline_count"), _hll_sketch("title").alias("titles"))
        .dropna(subset="publish_day")
    )
    weekly_sketch = F.hll_union_agg("titles").over(sector_day_window(1 - WEEK_DAYS, 0))
    return daily.select(
        "sector",
        "publish_day",
        "headline_count",
        _estimate_cardinality(F.col("titles")).alias("day_estimate"),
        _estimate_cardinality(weekly_sketch).alias("week_estimate"),
    )


def sampled_sentiment_index(
    headlines: DataFrame,
    lexicon: DataFrame,
    id_col: str,
    sample_size: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each sector's sentiment index by scoring only a uniform sample of its rows.

    ``id_col`` must be unique per row, even for duplicate headlines. The rows with the lowest
    hashes of it are sampled, so the result is independent of partitioning.
    """
    uniform_draw = F.xxhash64(F.lit(seed), id_col) / 2.0**64 + 0.5
    tagged = tag_title_sector(headlines).select(
        "sector", "title", uniform_draw.alias("draw")
    )
    sector_sizes = checkpoint(
        tagged.groupBy("sector").agg(F.count("*").alias("population"))
    )
    # Pre-filter to low draws. The probability of keeping too few rows for a sector is below 1e-20.
    expected_count = sample_size + 10 * math.sqrt(sample_size) + 100
    candidates = (
        tagged.filter(
            F.col("draw") * sector_sizes.agg(F.min("population")).scalar()
            <= expected_count
        )
        .join(F.broadcast(sector_sizes), "sector")  # one row per sector of the taxonomy
        .filter(F.col("draw") * F.col("population") <= expected_count)
    )
    sample = top_per_group(candidates, ["sector"], ["draw"], sample_size, "drawn")
    return aggregate_sentiment(
        label_sentiment(score_sentiment(sample, lexicon)), "sector", "population"
    ).select(
        "sector",
        F.col("population").alias("headline_count"),
        F.col("headline_count").alias("sample_count"),
        net_index().alias("index_estimate"),
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # A self-union makes the estimate independent of update order, and therefore of partitioning.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
