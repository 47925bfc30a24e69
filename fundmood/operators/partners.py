"""Exact distinct partner counts for members of overlapping groups, without generating all pairs.

Groups are bucketed into tiers by size. Starting from its largest groups, a member has one neighbor
set (``circle``) per tier: everyone in its groups in that tier. Members with identical groups in a
tier and all higher tiers share a neighbor set, so a large group is expanded once for all of its
members, regardless of which smaller groups they also belong to. A member's count is the sum, over
its neighbor sets, of the partners that appear in none of its higher-tier sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmood.operators.lookup import Lookup
from fundmood.sources.scratch import checkpoint

# Each tier spans this many doublings of the group size.
_TIER_DOUBLINGS = 3


def partner_counts(memberships: DataFrame) -> DataFrame:
    """Compute ``partner_count`` per ``startup_id`` from rows with ``cast_id`` and ``others``."""
    neighbor_sets = build_neighbor_sets(memberships)
    neighbors = expand_neighbor_sets(memberships, neighbor_sets)

    higher_tier_neighbors = neighbors.filter(F.col("tier") > 0).select(
        F.col("circle").alias("above"), "partner"
    )
    candidates = neighbors.select(
        "circle", "partner", F.explode("above").alias("above")
    )
    duplicates = Lookup(higher_tier_neighbors, "above", "partner").join_onto(
        candidates, "circle", "left_semi"
    )
    count_deltas = neighbors.select("circle", F.lit(1).alias("new")).union(
        duplicates.select("circle", "partner").distinct().select("circle", F.lit(-1))
    )
    new_partner_counts = Lookup(
        count_deltas.groupBy("circle").agg(F.sum("new").alias("new")), "circle"
    )
    # Subtract one because every startup is counted exactly once as its own partner.
    partner_count = (F.sum("new") - 1).alias("partner_count")
    return (
        new_partner_counts.join_onto(neighbor_sets, spread_by="startup_id")
        .groupBy("startup_id")
        .agg(partner_count)
    )


def build_neighbor_sets(memberships: DataFrame) -> DataFrame:
    """Assign each startup and tier a 128-bit set ID (``circle``) and higher-tier IDs (``above``)."""
    tier_window = Window.partitionBy("startup_id").orderBy(F.desc("tier"))
    hash_halves = {
        f"half_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "cast_id"))
        for seed in range(2)
    }
    higher_tiers_window = tier_window.rowsBetween(Window.unboundedPreceding, -1)
    return checkpoint(
        memberships.groupBy("startup_id", _tier())
        .agg(*(value.alias(name) for name, value in hash_halves.items()))
        .withColumn(
            "circle",
            F.array(*(F.bit_xor(name).over(tier_window) for name in hash_halves)),
        )
        .withColumn("above", F.collect_list("circle").over(higher_tiers_window))
        .drop(*hash_halves)
    )


def expand_neighbor_sets(memberships: DataFrame, neighbor_sets: DataFrame) -> DataFrame:
    """Return one row per distinct neighbor set and ``partner``, the largest intermediate result."""
    set_cols = ["circle", "tier", "above"]
    representatives = neighbor_sets.groupBy(*set_cols).agg(
        F.min("startup_id").alias("startup_id")
    )
    tiered_memberships = memberships.select("startup_id", _tier(), "cast_id")
    set_groups = Lookup(representatives, "startup_id", "tier").join_onto(
        tiered_memberships, spread_by="cast_id"
    )
    partners = memberships.select("cast_id", F.col("startup_id").alias("partner"))
    return checkpoint(
        set_groups.join(partners, "cast_id").select(*set_cols, "partner").distinct()
    )


def _tier() -> Column:
    return F.floor(F.log2(F.col("others") + 0.5) / _TIER_DOUBLINGS).alias("tier")
