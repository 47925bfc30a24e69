"""Tests for the operators that mitigate data skew from hot keys and large groups."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundmood.operators.components import connected_components
from fundmood.operators.lookup import Lookup, SparseLookup
from fundmood.session import temporary_settings
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        collect_rows(df.withColumn("part", F.spark_partition_id()), "part")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_matches_plain_join(spark, either_join, how):
    keys = ["hot"] * 3000 + [None] * 500 + [f"k{n}" for n in range(3000)]
    skewed_df = make_dataframe(spark, "id int, key string", enumerate(keys))
    lookup_df = make_dataframe(
        spark, "key string, n int", [("hot", 1), ("hot", 2), ("k7", 3), (None, 4)]
    )
    joined_df = Lookup(lookup_df, "key").join_onto(skewed_df, "id", how)
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("row_type, table_type", [("int", "long"), ("long", "int")])
def test_hot_key_matches_when_join_key_types_differ(
    spark, no_broadcast, row_type, table_type
):
    skewed_df = spark.range(5_000).withColumn("key", (F.col("id") % 2).cast(row_type))
    lookup_df = make_dataframe(spark, f"key {table_type}", [(0,), (1,)])
    assert Lookup(lookup_df, "key").join_onto(skewed_df, "id").count() == 5_000


def test_large_lookup_distributes_hot_key_across_partitions(spark, no_broadcast):
    skewed_df = spark.range(30_000).withColumn("key", F.greatest("id", F.lit(15_000)))
    joined_df = Lookup(spark.range(30_000).toDF("key"), "key").join_onto(
        skewed_df, "id"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    with temporary_settings(spark, NO_COALESCE_CONF):
        assert largest_partition_share(joined_df) < 0.35


def test_large_lookup_distributes_duplicate_rows_across_partitions(spark, no_broadcast):
    skewed_df = spark.range(30_000, numPartitions=64).select(
        F.least("id", F.lit(15_000)).alias("key")
    )
    joined_df = Lookup(spark.range(30_000).toDF("key"), "key").join_onto(
        skewed_df, "key"
    )
    with temporary_settings(spark, NO_COALESCE_CONF):
        assert largest_partition_share(joined_df) < 0.35


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_sparse_lookup_matches_plain_join(spark, filters_only, how):
    keys = [7] * 1000 + [None] * 100 + list(range(2000))
    skewed_df = make_dataframe(spark, "filter_bits int, key int", enumerate(keys))
    entries = [(7, -1), (None, -2), *((7 * n, n) for n in range(200))]
    lookup_df = make_dataframe(spark, "key long, n int", entries)
    joined_df = SparseLookup(lookup_df, "key").join_onto(skewed_df, "filter_bits", how)
    assert "filter_cell" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("entries, expected", [(40, range(40, 400)), (1_000, [20_000])])
def test_sparse_lookup_prefilters_shuffle_input_only_within_size_limit(
    spark, filters_only, monkeypatch, entries, expected
):
    def spy_join_onto(lookup, df, *args):
        shuffled_counts.append(df.count())
        return original_join_onto(lookup, df, *args)

    shuffled_counts = []
    original_join_onto = Lookup.join_onto
    monkeypatch.setattr(Lookup, "join_onto", spy_join_onto)
    joined_df = SparseLookup(spark.range(entries), "id").join_onto(
        spark.range(20_000), None, "left"
    )
    assert joined_df.count() == 20_000 and sum(shuffled_counts) in expected


def test_lookup_size_is_measured_in_bytes(spark):
    wide_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), 12 * 2**20))
    assert Lookup(spark.range(100_000), "id").is_small
    assert not Lookup(wide_df, "id").is_small


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_connected_components_of_chains_stars_and_cliques(spark, edges_per_task):
    ids = random.Random(7).sample(range(10**9), 1400)
    chain = ids[:1000]
    star = ids[1000:1300]
    clique = ids[1300:1310]
    pairs = ids[1310:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *((a, b) for a in clique for b in clique),
        *zip(pairs[::2], pairs[1::2]),
        (-1, -1),
    ]
    components_df = connected_components(
        make_dataframe(spark, "a long, b long", edges), edges_per_task
    )
    nodes_by_component = {}
    for node, component in collect_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [chain, star, clique, *zip(pairs[::2], pairs[1::2])]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
