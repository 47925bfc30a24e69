"""Check mentions, name groups, story groups and PageRank against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest

from fundmood.operators.attention import compute_pagerank, startup_attention_rank
from fundmood.operators.components import EDGES_SETTING
from fundmood.operators.grouping import startup_name_groups, story_groups
from fundmood.operators.mentions import startup_mentions
from fundmood.operators.partners import expand_neighbor_sets, build_neighbor_sets
from fundmood.session import temporary_settings
from tests.support import assert_same_rows, make_dataframe, headline, collect_rows


@pytest.fixture(params=["as_if_small", "as_if_large"])
def either_plan(request, spark):
    """Run a test with default settings, then with shuffle joins and many edge partitions."""
    if request.param == "as_if_large":
        request.getfixturevalue("no_broadcast")
    with temporary_settings(
        spark, {EDGES_SETTING: "20"} if request.param == "as_if_large" else {}
    ):
        yield


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component by checking every pair of nodes."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(nodes, 2):
        if has_edge(a, b):
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(row[j] + 1, previous_row[j + 1] + 1, previous_row[j] + (x != y))
            )
    return row[-1]


def test_counts_mentions_of_nested_and_overlapping_names(spark, lexicon, either_join):
    rng = random.Random(8)
    phrases = [
        rng.choices(["a", "b", "é", "7"], k=rng.randrange(1, 9)) for _ in range(260)
    ]
    names = phrases[:60]
    titles = phrases[60:] + phrases[60:100]
    expected_counts = Counter(
        name
        for name in {" ".join(name) for name in names}
        for title in titles
        if f" {name} " in f" {' '.join(title)} "
    )
    records = list(
        enumerate([*("-".join(name).upper() for name in names), None, "", "?"])
    )
    rows = [headline(", ".join(title)) for title in titles] + [
        headline(None),
        headline("?"),
    ]
    funding_df = make_dataframe(spark, "startup_funding", records)
    headlines_df = make_dataframe(spark, "headlines", rows)
    mentions_df = startup_mentions(funding_df, headlines_df, lexicon)
    assert_same_rows(
        mentions_df.select("name_key", "headline_count"), expected_counts.items()
    )


def test_name_groups_match_brute_force(spark, either_plan):
    rng = random.Random(9)

    def add_typo(name: str) -> str:
        position = rng.randrange(len(name) + 1)
        return (
            name[:position]
            + rng.choice(["", "a", "b", "𝐀"])
            + name[position + rng.randrange(2) :]
        )

    normalized_names = [
        "".join(rng.choices("ab", k=k)) for k in [7, 8, 9, 12, 63, 64, 65] * 3
    ]
    for _ in range(120):
        misspelled = add_typo(rng.choice(normalized_names))
        normalized_names.append(
            add_typo(misspelled) if rng.random() < 0.3 else misspelled
        )
    normalized_names += ["", ""]
    countries = rng.choices(["USA"] * 8 + ["usa", "", None], k=len(normalized_names))

    def is_fuzzy_match(a: int, b: int) -> bool:
        if not (countries[a] and countries[a] == countries[b] and normalized_names[a]):
            return False
        max_distance = (
            1 if min(len(normalized_names[a]), len(normalized_names[b])) >= 8 else 0
        )
        return edit_distance(normalized_names[a], normalized_names[b]) <= max_distance

    records = [
        (n, rng.choice([name, f" {name.upper()}, Inc."]), None, country)
        for n, (name, country) in enumerate(zip(normalized_names, countries))
    ]
    expected = [
        (n, min(g), len(g))
        for n, g in find_connected_components(
            range(len(normalized_names)), is_fuzzy_match
        ).items()
    ]
    assert_same_rows(
        startup_name_groups(make_dataframe(spark, "startup_funding", records)), expected
    )


def test_story_groups_match_brute_force(spark, either_plan):
    rng = random.Random(10)
    title_url_pairs = [
        (f"t{rng.randrange(150)}", rng.choice([None, "", *range(150)]))
        for _ in range(200)
    ]
    title_url_pairs = [
        (title, url if url in (None, "") else f"u{url}")
        for title, url in title_url_pairs * 2
    ]
    urls_by_title = {
        title: {u for t, u in title_url_pairs if t == title and u}
        for title, _ in title_url_pairs
    }
    expected = [
        (
            title,
            min(story),
            len(story),
            len(set().union(*(urls_by_title[member] for member in story))),
            sum(t in story for t, _ in title_url_pairs),
        )
        for title, story in find_connected_components(
            list(urls_by_title), lambda a, b: urls_by_title[a] & urls_by_title[b]
        ).items()
    ]
    invalid_pairs = [
        (title, f"u{n}") for n in range(150) for title in (None, " ", "[Removed]")
    ]
    rows = [
        headline(title and f"{title}\t", url=url)
        for title, url in title_url_pairs + invalid_pairs
    ]
    assert_same_rows(story_groups(make_dataframe(spark, "headlines", rows)), expected)


def assert_matches_pagerank(result_df, mention_sets: Counter) -> None:
    names = sorted({name for members in mention_sets for name in members})
    weights = np.zeros((len(names), len(names)))
    for members, title_count in mention_sets.items():
        for a, b in permutations(members, 2):
            weights[names.index(a), names.index(b)] += title_count
    weighted_degrees = weights.sum(axis=0)
    exact = np.linalg.solve(
        np.eye(len(names)) - 0.85 * weights / weighted_degrees,
        np.full(len(names), 0.15),
    )
    actual = sorted(collect_rows(result_df))
    assert [row[:3] for row in actual] == list(
        zip(names, (weights > 0).sum(axis=0), weighted_degrees)
    )
    assert [row[3] for row in actual] == pytest.approx(exact, rel=0.001)


def test_attention_rank_counts_distinct_titles(spark):
    titles = [
        "A meets B",
        "A meets B",
        "b, a and B",
        "A B C",
        "C buys D Labs",
        "E alone",
        None,
    ]
    funding_df = make_dataframe(
        spark, "startup_funding", enumerate(["A", "a", "B", "C", "D", "D Labs", "E"])
    )
    ranked_df = startup_attention_rank(
        funding_df, make_dataframe(spark, "headlines", map(headline, titles))
    )
    mention_sets = Counter({("a", "b"): 2, ("a", "b", "c"): 1, ("c", "d", "d labs"): 1})
    assert_matches_pagerank(ranked_df, mention_sets)


def test_pagerank_handles_salted_hub_and_large_mention_sets(spark, no_broadcast):
    rng = random.Random(11)
    names = [f"n{n}" for n in range(300)]
    mention_sets = Counter(
        tuple(sorted(rng.sample(names[:100], rng.randrange(2, 5)))) for _ in range(80)
    )
    mention_sets.update(("hub", name) for name in names[50:250])
    mention_sets.update(
        {tuple(names[240:]): 3, tuple(names[245:]): 1, tuple(names[230:246]): 1}
    )
    mention_sets.update([tuple(names[298:]), (names[235], names[290])])
    mention_sets_df = make_dataframe(
        spark, "members array<string>, weight long", mention_sets.items()
    )
    assert_matches_pagerank(
        compute_pagerank(mention_sets_df, memberships_per_key=20), mention_sets
    )


def test_title_with_many_mentions_avoids_pairwise_expansion(spark, either_join):
    names = [f"name{n}" for n in range(30_000)]
    titles = [" ".join(names), *(f"{name} meets outsider" for name in names)]
    funding_df = make_dataframe(
        spark, "startup_funding", enumerate([*names, "outsider"])
    )
    ranked_df = startup_attention_rank(
        funding_df, make_dataframe(spark, "headlines", map(headline, titles))
    )
    assert Counter(collect_rows(ranked_df, "partner_count", "total_weight")) == {
        (30_000, 30_000): 30_001
    }


def test_neighbor_expansion_scales_linearly_with_skewed_set_sizes(spark):
    def measure_rows_per_membership(startup_count: int) -> float:
        rng = random.Random(12)
        startup_ids = list(range(startup_count))
        mention_sets = [
            startup_ids,
            startup_ids[::2],
            *(rng.sample(startup_ids, 9) for _ in range(startup_count // 2)),
        ]
        rows = [
            (n, len(members) - 1, member)
            for n, members in enumerate(mention_sets)
            for member in members
        ]
        memberships_df = make_dataframe(
            spark, "cast_id long, others int, startup_id long", rows
        )
        return expand_neighbor_sets(
            memberships_df, build_neighbor_sets(memberships_df)
        ).count() / len(rows)

    small_input_ratio = measure_rows_per_membership(2_000)
    large_input_ratio = measure_rows_per_membership(4_000)
    assert (
        large_input_ratio == pytest.approx(small_input_ratio, rel=0.1)
        and large_input_ratio < 9
    )
