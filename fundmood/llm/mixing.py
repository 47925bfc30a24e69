"""Mix sources to target weights using Pareto order sampling (Rosen 1997).

Each source gets a target word count. The source is first replicated in full as many times as the
target allows. The remainder is filled by a sample with a fixed word count: each document has an
inclusion probability proportional to its preference and is ranked by the odds of a uniform draw
divided by the odds of that probability. The lowest-ranked documents are selected.

To avoid sorting a whole source in one task, a histogram of ranks locates the bucket containing the
cutoff, and only that bucket is sorted. Each document's rank is then compared with the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmood.llm.columns import join_by_key, uniform_draw
from fundmood.llm.words import split_words, map_text_batches
from fundmood.operators.lookup import Lookup
from fundmood.sources.scratch import checkpoint

RANK_BUCKETS = 2**14


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 1,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``copies``, ``source_size`` and ``target`` to each document.

    The budget is ``budget_share`` times the total word count, allocated by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed. The sampled word count is within half a document of the target. ``preference``
    is a per-document sampling weight expression, uniform by default. The result is deterministic
    and independent of partitioning.

    Null is treated as a regular source. A source without a positive weight has target 0, and
    duplicate weight rows are summed. Texts without words are never selected, and those without a
    positive preference only get full-source copies. Duplicate rows get the same random draw, so
    they are sampled as one long document.
    """
    source_key = F.struct(F.col("source").alias("source"))
    doc_weight = (
        F.lit(1.0)
        if preference is None
        else F.greatest(preference.cast("double"), F.lit(0.0))
    )
    doc_stats = docs.select(source_key, doc_weight, uniform_draw(seed), "text")
    doc_stats = checkpoint(
        _with_size(doc_stats.toDF("key", "liking", "draw", "text")).drop("text")
    )

    # Sum as decimals so the result does not depend on task completion order.
    weighted_size = F.sum(
        (F.col("size") * F.col("liking")).cast("decimal(38, 9)")
    ).cast("double")
    source_sizes = doc_stats.groupBy("key").agg(
        F.sum("size").alias("source_size"), weighted_size.alias("mass")
    )
    source_weights = weights.groupBy(source_key.alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    targets = _with_targets(
        source_sizes.join(source_weights, "key", "left"), budget_share, max_copies
    )
    quotas = Lookup(_with_quotas(targets), "key")

    ranked_docs = quotas.join_onto(doc_stats, spread_by="draw")
    ranked_docs = ranked_docs.withColumn(
        "rank", _sampling_rank(F.col("draw"), F.col("liking") * F.col("scale"))
    )
    sampling_params = quotas.table.join(
        _compute_rank_cutoffs(ranked_docs), "key", "left"
    )
    params_struct = F.struct(
        "whole", "scale", F.zeroifnull("cutoff").alias("cutoff")
    ).alias("copies")
    sampling_params = sampling_params.select(
        "key", "source_size", "target", params_struct
    )
    docs_with_params = join_by_key(docs, source_key, sampling_params, sparse=False)

    is_sampled = _sampling_rank(
        uniform_draw(seed), doc_weight * F.col("copies.scale")
    ) < F.col("copies.cutoff")
    copies = F.col("copies.whole") + is_sampled.cast("long")
    docs_with_size = _with_size(docs_with_params.withColumn("copies", copies))
    return docs_with_size.withColumn(
        "copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0)
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode each document into ``copies`` rows, numbered by ``copy_no``."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return mix_plan.withColumn("copy_no", F.explode(copy_numbers))


def _with_size(docs: DataFrame) -> DataFrame:
    def count_words(texts: pa.Array) -> dict[str, pa.Array]:
        return {"size": pc.list_value_length(split_words(texts)).fill_null(0)}

    return map_text_batches(docs, count_words, "size long", "text")


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap. Windows see only one row per source.

    This is water-filling: sources saturate in order of cap / weight. Removing a saturated source
    raises the words per unit weight left for the rest, and removing any other lowers it, so the
    maximum level is the correct one.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(0)
    asc_window = Window.orderBy(cap / weight, "key")
    desc_window = Window.orderBy((cap / weight).desc(), F.desc("key"))
    global_window = Window.partitionBy()

    budget = F.sum("source_size").over(global_window) * budget_share
    level = (budget - F.sum(cap).over(asc_window) + cap) / F.sum(weight).over(
        desc_window
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(global_window))
    return sources.withColumn("level", level).withColumn("target", target)


def _with_quotas(targets: DataFrame) -> DataFrame:
    """Split each target into full copies (``whole``) and remaining words (``rest``).

    ``scale`` converts a document's sampling weight to its inclusion probability.
    """
    full_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_copies * F.col("source_size")
    scale = F.zeroifnull(F.try_divide(remainder, "mass"))
    quota_cols = (
        full_copies.alias("whole"),
        remainder.alias("rest"),
        scale.alias("scale"),
    )
    return targets.select("key", "source_size", "target", *quota_cols)


def _sampling_rank(draw: Column, probability: Column) -> Column:
    """Return the odds ratio q as q / (1 + q): 0 at inclusion probability 1, and 1 at probability 0."""
    capped_probability = F.least(probability, F.lit(1.0))
    numerator = draw * (1 - capped_probability)
    return numerator / (numerator + (1 - draw) * capped_probability)


def _compute_rank_cutoffs(ranked_docs: DataFrame) -> DataFrame:
    """Compute the rank cutoff per source that brings the sampled word count closest to ``rest``."""

    def words_before(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - F.col("words")

    word_count = F.sum("size").alias("words")
    eligible = ranked_docs.filter(F.col("rank") < 1)
    eligible = eligible.withColumn("bucket", F.floor(F.col("rank") * RANK_BUCKETS))
    histogram = eligible.groupBy("key", "rest", "bucket").agg(word_count)
    sampled_buckets = histogram.withColumn("below", words_before("bucket")).filter(
        "below < rest"
    )
    boundary_buckets = sampled_buckets.groupBy("key").agg(
        *(F.max(name).alias(name) for name in ("bucket", "below"))
    )

    boundary_docs = Lookup(boundary_buckets, "key", "bucket").join_onto(
        eligible, spread_by="draw"
    )
    words_by_rank = boundary_docs.groupBy("key", "rest", "bucket", "below", "rank").agg(
        word_count
    )
    exceeds_quota = F.col("below") + words_before("rank") + F.col("words") / 2 > F.col(
        "rest"
    )
    limit = F.when(exceeds_quota, F.col("rank")).otherwise(
        (F.col("bucket") + 1) / RANK_BUCKETS
    )
    return (
        words_by_rank.withColumn("limit", limit)
        .groupBy("key")
        .agg(F.min("limit").alias("cutoff"))
    )
