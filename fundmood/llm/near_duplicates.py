"""Find near-duplicate groups with an inverted-index join on MinHash signature coordinates.

1. Index each document by every coordinate and value of its signature. Prune documents with too
   many singleton posting lists to reach the match threshold, and collapse identical shingle sets
   into one node.
2. Apply prefix filtering. With posting lists sorted by ascending length, two nodes that reach the
   threshold share one of the first few lists of both, so the long lists of common passages are
   never merged.
3. Pack candidate nodes into blocks of bounded size. Each block is joined in a task, which counts
   collisions and verifies edges against the full shingle sets.
4. Where a posting list still spans several components, join the nodes outside its largest
   component with all its blocks. No pair is missed, yet a large group of near duplicates costs
   only linear work plus its size times the number of nodes that narrowly miss joining it.

Tasks return only edges that connect separate components; candidate pairs are never materialised.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmood.llm.columns import document_key, join_by_key
from fundmood.llm.minhash import SKETCH_SCHEMA, SimilarityConfig, Tile
from fundmood.llm.words import map_text_batches
from fundmood.operators.components import connected_components
from fundmood.operators.lookup import Lookup, SparseLookup
from fundmood.sources.scratch import checkpoint

DEFAULT_SIMILARITY = SimilarityConfig()
BLOCK_SHINGLES = 400_000

# Per-node overhead added to the shingle count, which bounds the number of nodes in a block.
_NODE_WEIGHT = 1_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Shingles are word n-grams with A to Z lower-cased; a text shorter than n words is one shingle.
    Null texts and texts without words have no shingles and match nothing. Repeated rows are exact
    duplicates. A null id is the smallest only if its group has no other id. ``block_shingles``
    bounds per-task memory and does not affect the result.
    """
    grouped = _assign_group_leaders(docs, similarity, block_shingles)
    return grouped.select(
        "key.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one unmodified row per ``find_near_duplicates`` group, the one with the smallest id."""
    key_counts = (
        _assign_group_leaders(docs, similarity, BLOCK_SHINGLES)
        .groupBy("key", "leader")
        .count()
    )
    is_leader = F.col("key") == F.col("leader")
    duplicate_keys = checkpoint(key_counts.filter(~is_leader | (F.col("count") > 1)))
    unique_leaders = join_by_key(
        docs, document_key(), duplicate_keys.select("key"), "left_anti"
    )
    repeated_leaders = join_by_key(
        docs,
        document_key(),
        duplicate_keys.filter(is_leader).select("key"),
        "left_semi",
    )
    return unique_leaders.union(repeated_leaders.dropDuplicates(["doc_id", "text"]))


def _assign_group_leaders(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (its group's representative key)."""
    texts = docs.select(document_key().alias("key"), "text")
    sketches = map_text_batches(texts, similarity.sketch, SKETCH_SCHEMA, "text").drop(
        "text"
    )
    sketches = checkpoint(sketches.withColumn("node", F.monotonically_increasing_id()))
    nonempty_sketches = sketches.filter(F.col("n_shingles") > 0)

    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("last"), "key")
    shingle_sets = nonempty_sketches.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min(nulls_last_key).alias("first"),
        F.count("*").alias("copies"),
    )
    shingle_sets = checkpoint(shingle_sets)
    candidate_ids = shingle_sets.select("node").join(
        _find_isolated_nodes(nonempty_sketches, similarity), "node", "left_anti"
    )
    nodes = SparseLookup(candidate_ids, "node").join_onto(
        nonempty_sketches, spread_by=None
    )
    components = _find_components(checkpoint(nodes), texts, similarity, block_shingles)

    grouped = shingle_sets.join(components.hint("shuffle_hash"), "node", "left")
    grouped = grouped.filter(F.col("component").isNotNull() | (F.col("copies") > 1))
    grouped = checkpoint(
        grouped.withColumn("component", F.coalesce("component", "node"))
    )
    leaders = grouped.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    sets_with_leader = Lookup(leaders, "component").join_onto(grouped, spread_by="node")
    rows = sketches.select("key", "n_shingles", "digest", "node")
    rows = Lookup(sets_with_leader.select("digest", "leader"), "digest").join_onto(
        rows, "node", "left"
    )
    return rows.select("key", "n_shingles", F.coalesce("leader", "key").alias("leader"))


def _build_postings(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", F.posexplode("signature").alias("coordinate", "list"))


def _find_isolated_nodes(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes with too few shared posting lists to reach the match threshold."""
    postings = _build_postings(sketches)
    list_stats = postings.groupBy("list").agg(
        F.min("node").alias("node"), F.count("*").alias("length")
    )
    singleton_counts = list_stats.filter(F.col("length") == 1).groupBy("node").count()
    max_singletons = similarity.coordinates - similarity.min_collisions
    return (
        singleton_counts.filter(F.col("count") > max_singletons)
        .select("node")
        .hint("shuffle_hash")
    )


def _prefixes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's shared posting ``lists``, excluding the ``min_collisions - 1`` longest.

    ``prefix`` holds their signature coordinates.
    """
    postings = _build_postings(nodes)
    list_lengths = (
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )
    shared_postings = Lookup(list_lengths, "list", may_broadcast=False).join_onto(
        postings, spread_by="node"
    )
    sorted_lists = F.sort_array(
        F.collect_list(F.struct("length", "list", "coordinate"))
    )
    prefix_length = F.size("lists") - similarity.min_collisions + 1
    node_lists = (
        shared_postings.groupBy("node")
        .agg(sorted_lists.alias("lists"))
        .filter(prefix_length > 0)
    )
    prefix = F.slice("lists", 1, prefix_length)
    return node_lists.withColumns(
        {"lists": prefix["list"], "prefix": prefix["coordinate"]}
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a near duplicate."""
    prefixes = checkpoint(_prefixes(nodes, similarity))
    postings = prefixes.select("node", F.explode("lists").alias("list"))
    node_weights = nodes.select(
        "node", "key", (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    )
    candidates = node_weights.join(prefixes.drop("lists"), "node").join(
        _find_hubs(postings), "node"
    )
    candidates = checkpoint(candidates)

    candidate_lookup = SparseLookup(candidates.select("key", "node", "prefix"), "key")
    members = candidate_lookup.join_onto(texts, spread_by="key").dropDuplicates(
        ["node"]
    )
    schema = "signature array<long>, shingles array<long>"
    members = map_text_batches(members, similarity.sketch, schema, "text")
    members = checkpoint(members.drop("key", "text"))

    candidates = candidates.select("node", "hub", "weight")
    tiles = _build_neighbour_tiles(candidates, block_shingles)
    neighbour_edges = checkpoint(_join_tiles(tiles, members, similarity))
    labelled_nodes = candidates.join(
        connected_components(neighbour_edges).hint("shuffle_hash"), "node", "left"
    )
    label_cols = {
        "linked": F.isnotnull("component"),
        "component": F.coalesce("component", "node"),
    }
    labelled_nodes = checkpoint(labelled_nodes.withColumns(label_cols))
    cross_edges = _join_tiles(
        _build_cross_component_tiles(labelled_nodes, postings, block_shingles),
        members,
        similarity,
    )
    return connected_components(neighbour_edges.union(cross_edges))


def _find_hubs(postings: DataFrame) -> DataFrame:
    """Find each node's ``hub``, the smallest node within two hops. Near duplicates usually share it."""
    list_heads = Lookup(
        postings.groupBy("list").agg(F.min("node").alias("head")), "list"
    )
    min_neighbours = (
        list_heads.join_onto(postings, spread_by="node")
        .groupBy("node")
        .agg(F.min("head"))
    )
    next_hop = Lookup(min_neighbours.toDF("via", "hub"), "via")
    return next_hop.join_onto(
        next_hop.table.toDF("node", "via"), spread_by="node"
    ).drop("via")


def _with_blocks(nodes: DataFrame, block_shingles: int, *keys: str) -> DataFrame:
    """Hash-partition each key's nodes into as many ``blocks`` as their total weight requires.

    ``number`` is the index of the node's block.
    """
    block_counts = nodes.groupBy(*keys).agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    nodes_with_counts = Lookup(block_counts, *keys).join_onto(nodes, spread_by="node")
    return nodes_with_counts.withColumn("number", F.pmod(F.xxhash64("node"), "blocks"))


def _build_neighbour_tiles(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each block with its hub's next block, so that components can span blocks."""
    tile_numbers = F.array_distinct(
        F.array("number", (F.col("number") + 1) % F.col("blocks"))
    )
    assignments = _with_blocks(nodes, block_shingles, "hub").withColumn(
        "number", F.explode(tile_numbers)
    )
    tile_id = F.concat_ws(" ", "hub", "number").alias("tile")
    return assignments.select(
        tile_id, "node", F.col("node").alias("component"), F.lit(True).alias("probe")
    )


def _build_cross_component_tiles(
    nodes: DataFrame, postings: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles covering every pair of nodes in different components that share a prefix list.

    At least one node of each pair is outside that list's largest component and is flagged ``stray``.
    Ties favour ``linked`` components, so the same few nodes are flagged on every list.
    """
    labels = nodes.select("node", "linked", "component")
    postings = postings.join(labels.hint("shuffle_hash"), "node")
    component_sizes = postings.groupBy("list", "linked", "component").count()
    largest_component = F.max(F.struct("count", "linked", "component"))[
        "component"
    ].alias("largest")
    mixed_lists = component_sizes.groupBy("list").agg(
        largest_component, F.count("*").alias("components")
    )
    mixed_lists = Lookup(
        mixed_lists.filter(F.col("components") > 1).drop("components"), "list"
    )
    is_minority = (F.col("component") != F.col("largest")).alias("stray")
    mixed_postings = checkpoint(
        mixed_lists.join_onto(postings, spread_by="node").select(
            "list", "node", is_minority
        )
    )

    candidates = nodes.join(
        mixed_postings.groupBy("node").agg(F.max("stray").alias("probes")), "node"
    )
    partitioned_nodes = _with_blocks(candidates, block_shingles, "hub", "probes")
    block_id = F.concat_ws(" ", "hub", "probes", "number").alias("block")
    block_assignments = checkpoint(
        partitioned_nodes.select(block_id, "probes", "node", "component")
    )

    list_blocks = mixed_postings.join(block_assignments, "node").groupBy(
        "list", "block", "probes"
    )
    list_blocks = list_blocks.agg(F.max("stray").alias("stray"))
    probe_blocks = Lookup(
        list_blocks.filter("stray").select("list", F.col("block").alias("prober")),
        "list",
    )
    matched_blocks = probe_blocks.join_onto(list_blocks, spread_by="block")
    pair = F.array("prober", "block")
    block_pairs = matched_blocks.select(
        F.when(F.col("probes"), F.sort_array(pair)).otherwise(pair).alias("ends")
    )
    tile_blocks = block_pairs.distinct().select(
        F.array_join("ends", " with ").alias("tile"),
        F.posexplode(F.array_distinct("ends")).alias("side", "block"),
    )
    tile_assignments = Lookup(block_assignments, "block").join_onto(
        tile_blocks, spread_by="tile"
    )
    return tile_assignments.select(
        "tile", "node", "component", (F.col("side") == 0).alias("probe")
    )


def _join_tiles(
    seats: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the edges ``(a, b)`` found in each ``tile``. ``seats`` assigns nodes to tiles."""
    min_collisions = similarity.min_collisions

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = list(Tile(tile, similarity, min_collisions).links())
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    tile_members = Lookup(seats, "node").join_onto(members, spread_by=None)
    return tile_members.groupBy("tile").applyInArrow(find_edges, "a long, b long")
