"""Tests comparing data mixing with a reference that sorts each source. Documents are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundmood.llm import mixing
from fundmood.llm.columns import uniform_draw
from fundmood.llm.mixing import assign_cyclic_weights, plan_mix, explode_copies
from tests.llm.brute_force import capped_targets
from tests.llm.support import EDGE_CASE_DOCS, documents
from tests.plain import group_rows
from tests.support import assert_same_rows, make_dataframe, collect_rows


def weights(spark, rows):
    return make_dataframe(spark, "source string, weight double", rows)


def pareto_sample(docs: list, target: float) -> dict[int, int]:
    """Return the number of copies of each document in one source using Pareto sampling."""
    full_copies, remainder = divmod(target, sum(doc.size for doc in docs))
    scale = remainder / sum(doc.size * doc.liked for doc in docs)

    def odds_ratio(doc) -> float:
        inclusion_prob = min(1, scale * doc.liked)
        return (
            doc.drawn / (1 - doc.drawn) * (1 - inclusion_prob) / inclusion_prob
            if inclusion_prob
            else 0
        )

    copies, cumulative_size = {}, 0
    for doc in sorted(docs, key=odds_ratio):
        copies[doc.doc_id] = int(full_copies) + (
            cumulative_size + doc.size / 2 <= remainder
        )
        cumulative_size += doc.size
    return copies


def test_mix_matches_sort_based_reference(spark, either_join, monkeypatch):
    monkeypatch.setattr(mixing, "RANK_BUCKETS", 8)
    rng = random.Random(7)
    sources = ["Z", "a", "b", "hot", "é", "￿", "😀", None]
    rows = [
        (
            n,
            "w " * rng.randint(1, 50),
            rng.choice(sources + ["hot"] * 8),
            rng.choice([1, 2, 20]),
        )
        for n in range(1_500)
    ]
    docs_df = documents(spark, rows, "source string", "liked long")
    docs_df = docs_df.withColumn("drawn", uniform_draw(seed=3))
    plan_df = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, [5, 2, 1]),
        1.5,
        2,
        F.col("liked"),
        seed=3,
    )
    by_source = group_rows(plan_df.collect(), "source")

    sizes = {
        source: sum(len(d.text.split()) for d in source_docs)
        for source, source_docs in by_source.items()
    }
    targets = capped_targets(sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5, 2)
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] for source in sources)
        < len(sources)
    )
    for source, source_docs in by_source.items():
        assert source_docs[0].source_size == sizes[source]
        assert source_docs[0].target == pytest.approx(targets[source])
        assert {doc.doc_id: doc.copies for doc in source_docs} == pareto_sample(
            source_docs, targets[source]
        )
        assert (
            abs(sum(doc.size * doc.copies for doc in source_docs) - targets[source])
            <= 25
        )


def test_inclusion_is_proportional_to_preference_regardless_of_partitioning(spark):
    def sample_doc_ids(partitions: int) -> set[tuple]:
        ids_df = spark.range(20_000, numPartitions=partitions)
        docs_df = ids_df.selectExpr("id AS doc_id", "'w' AS text", "'a' AS source")
        plan_df = plan_mix(
            docs_df, weights(spark, [("a", 1.0)]), 0.3, preference=F.col("doc_id") % 4
        )
        return set(collect_rows(explode_copies(plan_df), "doc_id"))

    sample = sample_doc_ids(partitions=2)
    assert len(sample) == 6_000 and sample == sample_doc_ids(partitions=7)
    by_preference = Counter(doc_id % 4 for (doc_id,) in sample)
    assert by_preference == pytest.approx({1: 1_000, 2: 2_000, 3: 3_000}, rel=0.08)


def test_edge_case_rows_and_weights(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "no weight", "unlisted"),
        (2, "zero weight", "barred"),
        (3, "", "void"),
    ]
    docs_df = documents(spark, rows, "source string")
    weights_df = weights(
        spark,
        [(None, 1.0), (None, 2.0), ("barred", 0.0), ("void", 9.0), ("gone", None)],
    )
    mix_df = explode_copies(plan_mix(docs_df, weights_df, budget_share=5, max_copies=2))
    expected = [
        (*row, n, "extra")
        for row in EDGE_CASE_DOCS
        if (row[1] or "").strip()
        for n in (1, 2)
    ]
    assert_same_rows(mix_df.select("doc_id", "text", "copy_no", "rank"), expected)


def test_empty_table(spark):
    docs_df = documents(spark, [], "source string")
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).isEmpty()
