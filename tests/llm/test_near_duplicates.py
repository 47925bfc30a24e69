"""Test near-duplicate detection against a brute-force pairwise comparison on synthetic texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundmood.llm import near_duplicates
from fundmood.llm.minhash import SimilarityConfig
from fundmood.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    documents,
    replace_random_words,
    prose,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def make_numbered_text(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


@pytest.fixture(scope="module")
def hard_docs() -> list[tuple]:
    rng = random.Random(15)
    original = prose(rng, 150)
    passage = prose(rng, 60)
    texts = [replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(120)]
    texts += [f"{passage} {prose(rng, rng.randint(3, 30))}" for _ in range(60)]
    texts += [
        make_numbered_text("chain", start, start + 100) for start in range(0, 400, 10)
    ]
    texts += [
        make_numbered_text("at", 0, 79),
        make_numbered_text("at", 0, 104),
        make_numbered_text("below", 0, 78),
    ]
    texts += [
        make_numbered_text("below", 0, 104),
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "b a",
    ]
    texts += [prose(rng, 30)] * 20 + [f"{VERY_LONG_TEXT} and a new end"]
    return [*zip(rng.sample(range(1_000), len(texts)), texts), *EDGE_CASE_DOCS]


def test_matches_brute_force_on_borderline_groups_chains_and_edge_cases(
    spark, hard_docs
):
    expected = brute_force.near_duplicates(hard_docs)
    assert_same_rows(find_near_duplicates(documents(spark, hard_docs)), expected)
    component_sizes = Counter(component_id for _, _, component_id in expected)
    assert (
        40 in component_sizes.values() and list(component_sizes.values()).count(1) > 40
    )


def test_matches_brute_force_with_small_blocks_and_shuffle_joins(
    spark, hard_docs, no_broadcast
):
    components_df = find_near_duplicates(
        documents(spark, hard_docs), block_shingles=5_000
    )
    assert_same_rows(components_df, brute_force.near_duplicates(hard_docs))


def test_large_near_duplicate_group_has_bounded_replication_and_tile_size(
    spark, monkeypatch
):
    def join_tiles_spy(assignments_df, *args):
        tile_sizes.extend(
            size
            for (size,) in collect_rows(assignments_df.groupBy("tile").count(), "count")
        )
        return join_tiles(assignments_df, *args)

    tile_sizes = []
    join_tiles = near_duplicates._join_tiles
    rng = random.Random(16)
    monkeypatch.setattr(near_duplicates, "_join_tiles", join_tiles_spy)
    original = prose(rng, 200)
    docs_df = documents(
        spark, [(n, replace_random_words(rng, original, 1)) for n in range(3_000)]
    )
    components_df = find_near_duplicates(docs_df, block_shingles=60_000)
    assert collect_rows(components_df.groupBy("component_id").count()) == [(0, 3_000)]
    assert sum(tile_sizes) == 2 * 3_000 and max(tile_sizes) < 200


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (3, "A B"),
        (3, "A B"),
        (3, "other"),
        (None, "a b"),
        (None, "no id"),
    ]
    docs_df = documents(spark, [*rows, (7, None), (8, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, "A B"), (3, "other"), (None, "no id"), (7, None), (8, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_deduplication_with_prefiltered_joins(spark, filters_only):
    rng = random.Random(17)
    texts = [prose(rng, 100) for _ in range(60)]
    rows = list(
        enumerate(
            texts
            + texts[:10]
            + [replace_random_words(rng, text, 1) for text in texts[5:25]]
        )
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows + rows[40:50] + [(None, None)])
    )
    assert "filter_cell" in get_physical_plan(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), rows[:60] + [(None, None)]
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_collisions_at_threshold_are_binomial():
    config = SimilarityConfig()
    texts = [
        make_numbered_text(f"p{pair}w", 0, n_words)
        for pair in range(1_000)
        for n_words in (34, 44)
    ]
    signatures = np.array(config.sketch(pa.array(texts))["signature"].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == pytest.approx(
        (96, 24**0.5), abs=0.5
    )
    assert collisions.min() > config.min_collisions == 71


def test_rejects_similarity_config_without_safe_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=10, coordinates=16)
