"""Connected components by repeated random contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (2020): every node
merges into the node of lowest random priority that it is known to reach, which removes a
constant fraction of the nodes per level regardless of path length. Here each task traverses all
the edges in its partition rather than a single hop, so far fewer levels are needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.operators.lookup import Lookup
from fundmood.sources.scratch import checkpoint_and_sum

EDGES_SETTING = "spark.fundmood.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Return the ``component`` of every ``node`` that the edges ``(a, b)`` link to another node.

    Each component is identified by one of its nodes. Partitions are sized by edge count, so even
    a node with a third of all edges causes no skew. ``edges_per_task`` defaults to the
    ``spark.fundmood.edgesPerTask`` setting.
    """
    setting = edges.sparkSession.conf.get(EDGES_SETTING, str(DEFAULT_EDGES_PER_TASK))
    return _contract_graph(edges, edges_per_task or int(setting), level=0)


def _contract_graph(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges, edge_count = checkpoint_and_sum(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct(), F.lit(1)
    )
    if edge_count <= edges_per_task:
        return _find_local_components(edges.coalesce(1), seed=level).drop("priority")

    num_partitions = math.ceil(edge_count / edges_per_task)
    local_components = _find_local_components(
        edges.repartitionByRange(num_partitions, "a", "b"), seed=level
    )
    representative = F.min(F.struct("priority", "component"))["component"]
    node_mapping = Lookup(
        local_components.groupBy("node").agg(representative.alias("component")), "node"
    )
    for end, other_end in ("ab", "ba"):
        remapped = node_mapping.join_onto(
            edges.withColumnRenamed(end, "node"), spread_by=other_end
        )
        edges = remapped.select(F.col("component").alias(end), other_end).distinct()

    contracted = _contract_graph(edges, edges_per_task, level + 1).toDF(
        "component", "final"
    )
    resolved = Lookup(contracted, "component").join_onto(
        node_mapping.table, spread_by="node", how="left"
    )
    return resolved.select("node", F.coalesce("final", "component").alias("component"))


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable within the same partition."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = list(batches)
        if not buffered:
            return
        endpoints = pa.concat_arrays(
            [batch[end] for end in "ab" for batch in buffered]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priority[codes] = np.concatenate(
            [batch[f"p{end}"] for end in "ab" for batch in buffered]
        )
        order = priority.argsort(kind="stable")
        a, b = order.argsort()[codes].reshape(2, -1)

        root = np.arange(len(order))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(order)
        columns = {
            "node": nodes,
            "component": nodes.take(root),
            "priority": priority[order][root],
        }
        yield pa.record_batch(columns)

    node_type = edges.schema["a"].dataType.simpleString()
    priorities = {f"p{end}": F.xxhash64(F.lit(seed), end) for end in "ab"}
    schema = f"node {node_type}, component {node_type}, priority bigint"
    return edges.withColumns(priorities).mapInArrow(union_find, schema)
