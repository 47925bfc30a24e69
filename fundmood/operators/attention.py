"""PageRank over the graph of startups co-mentioned in headlines.

The graph is stored as a hypergraph: each hyperedge (``cast_id``) is a set of co-mentioned startups,
weighted by its number of titles. A member receives the hyperedge's total minus its own
contribution, so an iteration costs one row per membership instead of one per pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.operators.lookup import Lookup
from fundmood.operators.mentions import NameIndex, with_name_key
from fundmood.operators.partners import partner_counts
from fundmood.sources.scratch import checkpoint

DAMPING = 0.85
TOLERANCE = 0.001

# Target memberships per join key. Startups with more are salted to avoid skew.
MEMBERSHIPS_PER_KEY = 50_000

_MAX_STEPS_PER_CYCLE = 8
_MAX_CYCLES = 40


def startup_attention_rank(funding: DataFrame, headlines: DataFrame) -> DataFrame:
    """Return the partner count, total weight and PageRank of each co-mentioned startup."""
    name_index = NameIndex(with_name_key(funding).select("name_key").distinct())
    hyperedges = (
        name_index.find(headlines.select("title").distinct())
        .groupBy("title_id")
        .agg(F.sort_array(F.collect_list("name_key")).alias("members"))
        .filter(F.size("members") > 1)
        .groupBy("members")
        .agg(F.count("*").alias("weight"))
    )
    return compute_pagerank(hyperedges)


def compute_pagerank(
    hyperedges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    memberships_per_key: int = MEMBERSHIPS_PER_KEY,
) -> DataFrame:
    """Rank the ``members`` of distinct, weighted hyperedges to within a relative ``tolerance``."""
    unique_id = F.monotonically_increasing_id()
    members = checkpoint(
        hyperedges.withColumns(
            {"cast_id": unique_id, "others": F.size("members") - 1}
        ).select("cast_id", "weight", "others", F.explode("members").alias("name_key"))
    )
    totals = members.groupBy("name_key").agg(
        F.sum(F.col("weight") * F.col("others")).alias("total_weight"),
        F.ceil(F.count("*") / memberships_per_key).alias("salts"),
    )
    startups = Lookup(totals.withColumn("startup_id", unique_id), "name_key")
    memberships = checkpoint(
        startups.join_onto(members, spread_by="cast_id")
        .withColumn("salt", F.pmod(F.xxhash64("cast_id"), F.col("salts")))
        .drop("name_key")
    )
    return (
        startups.table.join(partner_counts(memberships), "startup_id")
        .join(
            _solve_pagerank(startups.table, memberships, damping, tolerance),
            "startup_id",
        )
        .select("name_key", "partner_count", "total_weight", "attention")
    )


def _solve_pagerank(
    startups: DataFrame, memberships: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until the residual-based error bound is within the tolerance.

    The graph is undirected, so Chebyshev step sizes apply; they need about a third of the
    steps of plain power iteration. A checkpoint truncates the lineage after each cycle of steps.
    """
    state = _with_residual(
        startups.withColumn("attention", F.lit(1.0)), memberships, damping
    )
    steps = _MAX_STEPS_PER_CYCLE
    for _ in range(_MAX_CYCLES):
        for step in range(steps):
            step_size = 1 / (1 - damping * math.cos(math.pi * (step + 0.5) / steps))
            next_attention = F.col("attention") + step_size * F.col("residual")
            state = _with_residual(
                state.withColumn("attention", next_attention), memberships, damping
            )
        state = checkpoint(state)
        error_ratio = _error_bound(state, damping) / tolerance
        if error_ratio <= 1:
            return state.select("startup_id", "attention")
        steps = min(
            _MAX_STEPS_PER_CYCLE,
            math.ceil(math.acosh(error_ratio) / math.acosh(1 / damping)) + 1,
        )
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def _error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of every startup's attention.

    A residual of ``c`` everywhere would shift each value by ``c / (1 - damping)`` of itself, and
    one of ``c * total_weight`` by ``c * total_weight / (1 - damping)``. The actual residual is
    bounded by a sum of the two, so that a hub's larger residual does not prolong the iteration.
    """
    weight = F.col("total_weight")
    attention_per_weight = state.agg(F.min(F.abs("attention") / weight)).scalar()
    residual_bound = state.agg(
        F.max(F.abs("residual") / (1 + weight * attention_per_weight))
    ).first()[0]
    shift = (residual_bound or 0.0) / (1 - damping)
    return 2 * shift / (1 - shift) if shift < 0.5 else 4 * shift


def _with_residual(
    state: DataFrame, memberships: DataFrame, damping: float
) -> DataFrame:
    """Add ``residual``: each startup's next power-iteration value minus its current attention."""
    salted_state = state.selectExpr(
        "startup_id", "attention", "explode(sequence(0, salts - 1)) AS salt"
    )
    contribution = F.col("attention") / F.col("total_weight")
    partner_contributions = (
        F.sum(contribution).over(Window.partitionBy("cast_id")) - contribution
    )
    target_attention = 1 - damping + damping * F.sum("received")
    return (
        memberships.join(salted_state, ["startup_id", "salt"])
        .withColumn("received", F.col("weight") * partner_contributions)
        .groupBy("startup_id", "total_weight", "salts")
        .agg(
            F.max("attention").alias("attention"),
            (target_attention - F.max("attention")).alias("residual"),
        )
    )
