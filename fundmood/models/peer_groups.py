"""Cluster startups into peer groups by the amount raised at each funding stage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.schemas import STAGE_COLUMNS
from fundmood.session import run_concurrently
from fundmood.sources.published import VersionedTable
from fundmood.sources.scratch import checkpoint

# A single initialization can converge to a poor local optimum, so keep the best of several runs.
NUM_KMEANS_RUNS = 3


def cluster_funding_profiles(
    funding: DataFrame, clusters_dir: str, k: int = 8, seed: int = 0
) -> DataFrame:
    """Return each record's k-means cluster and its distance to the cluster centroid.

    A profile is the vector of log-scaled amounts raised at each stage. There are ``k`` clusters
    unless there are fewer distinct profiles. Centroids and sizes are published to ``clusters_dir``.
    """
    amounts = [F.greatest(name, F.lit(0.0)) for name in STAGE_COLUMNS]
    records = funding.filter(F.greatest(*STAGE_COLUMNS) > 0).select(
        "record_id",
        sum((amount > 0).cast("int") for amount in amounts).alias("stage_count"),
        F.array(*(F.log10(1 + amount) for amount in amounts)).alias("profile"),
    )
    assignments, clusters = _fill_empty_clusters(_assign_clusters(records, k, seed), k)
    stored = VersionedTable(funding.sparkSession, clusters_dir).replace(
        clusters.drop("is_mixed")
    )
    distances = _with_distance(assignments, stored)
    return distances.select("record_id", "stage_count", "cluster_no", "distance")


def _assign_clusters(records: DataFrame, k: int, seed: int) -> DataFrame:
    # Duplicate amounts are common, so fit on distinct profiles weighted by their counts.
    features = array_to_vector(F.col("profile"))
    profiles = checkpoint(
        records.groupBy("profile").count().withColumn("features", features)
    )
    if profiles.isEmpty():
        return records.withColumn("cluster_no", F.lit(0))
    # The default block solver fails when initialized with fewer than k centroids.
    options = {
        "solver": "row",
        "weightCol": "count",
        "predictionCol": "cluster_no",
        "tol": 0.01,
    }
    fit_tasks = (
        partial(KMeans(k=k, seed=seed + i, **options).fit, profiles)
        for i in range(NUM_KMEANS_RUNS)
    )
    best_model = min(
        run_concurrently(records.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(records.withColumn("features", features))


def _fill_empty_clusters(assignments: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Fill each empty cluster by reassigning the profile farthest from its centroid."""
    while True:
        clusters = checkpoint(_summarize_clusters(assignments))
        unused_ids = set(range(k)) - {row.cluster_no for row in clusters.take(k)}
        candidates = _with_distance(assignments, clusters).filter("is_mixed")
        farthest = (
            candidates.orderBy(F.desc("distance"), "profile").first()
            if unused_ids
            else None
        )
        if farthest is None:
            return assignments, clusters
        new_cluster = F.when(
            F.col("profile") == F.lit(farthest.profile), min(unused_ids)
        )
        assignments = assignments.withColumn(
            "cluster_no", F.coalesce(new_cluster, "cluster_no")
        )


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    means = (F.avg(F.col("profile")[i]) for i in range(len(STAGE_COLUMNS)))
    return assignments.groupBy("cluster_no").agg(
        F.array(*means).alias("mean_profile"),
        F.count("*").alias("size"),
        (F.min(F.xxhash64("profile")) != F.max(F.xxhash64("profile"))).alias(
            "is_mixed"
        ),
    )


def _with_distance(assignments: DataFrame, clusters: DataFrame) -> DataFrame:
    diffs = [
        F.col("profile")[i] - F.col("mean_profile")[i]
        for i in range(len(STAGE_COLUMNS))
    ]
    joined = assignments.join(
        F.broadcast(clusters), "cluster_no"
    )  # clusters has at most k rows
    return joined.withColumn("distance", F.sqrt(sum(diff * diff for diff in diffs)))
