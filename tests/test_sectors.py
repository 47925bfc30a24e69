"""Tests for sector tagging with built-in and custom taxonomies."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundmood.functions.taxonomy import BROAD, MARKET, Taxonomy
from fundmood.operators.custom_sectors import tag_custom_sector
from fundmood.operators.sectors import keyword_audit
from tests.support import assert_same_rows, make_dataframe, headline, collect_rows


def test_keywords_match_substrings_in_sector_priority_order(spark):
    expected = [
        ("Acme raises $5M", "Technology", "other"),
        ("Fintech lender grows", "Technology", "other"),
        ("Venture capital slows", "Technology", "other"),
        ("Neobank files for IPO", "Fintech", "other"),
        ("Hospital drug trial ends", "Healthcare", "medical"),
        ("Fashion marketplace opens", "Consumer & Retail", "ecommerce"),
        ("University adds courses", "Education", "other"),
        ("Revenue doubles", "CleanTech", "other"),
        ("Film studios merge", "Media & Entertainment", "mobile"),
        ("Mobile app launch", "Other", "software"),
        ("CRISPR study", "Other", "biotech"),
        ("Online shop closes", "Other", "web"),
        ("Cloud outage", "Technology", "enterprise"),
        ("Wind farm sold", "Other", "cleantech"),
        (None, "Other", "other"),
    ]
    headlines_df = make_dataframe(
        spark, "headlines", [headline(title) for title, _, _ in expected]
    )
    assert_same_rows(
        headlines_df.select("title", BROAD.sector(), MARKET.sector()), expected
    )


def test_phrase_matches_across_title_and_description(spark):
    headlines_df = make_dataframe(
        spark, "headlines", [headline("Deep", description="learning")]
    )
    assert collect_rows(headlines_df.select(BROAD.sector())) == [("Technology",)]


def test_keywords_are_matched_literally(spark):
    keywords = ["it's", "a\\b", "${spark.app.name}", "%", '"']
    taxonomy = Taxonomy(
        "odd", ["title"], "none'", {keyword: [keyword] for keyword in keywords}
    )
    titles_df = make_dataframe(
        spark, "title string", [(title,) for title in [*keywords, "fundmood"]]
    )
    assert collect_rows(titles_df.select(taxonomy.sector())) == [
        (tag,) for tag in [*keywords, "none'"]
    ]


@given(st.lists(st.lists(st.text("ab", min_size=1, max_size=3))), st.text("abc"))
def test_pruning_shadowed_keywords_preserves_tags(keyword_lists, text):
    def find_first_sector(keywords_by_sector):
        return next(
            (
                s
                for s, keywords in keywords_by_sector.items()
                if any(k in text for k in keywords)
            ),
            None,
        )

    taxonomy = Taxonomy("random", ["title"], "none", dict(enumerate(keyword_lists)))
    assert find_first_sector(taxonomy.deciding_keywords()) == find_first_sector(
        taxonomy.keywords
    )


def test_audit_distinguishes_substring_from_whole_word_matches(spark):
    titles = ["Acme raises", "AI: raises hopes", "Fintech grows"]
    audit_df = keyword_audit(
        make_dataframe(spark, "headlines", map(headline, titles)), [BROAD]
    )
    assert_same_rows(
        audit_df.filter("hit_count > 0").drop("taxonomy", "sector"),
        [("ai", 2, 1, 2), ("tech", 1, 0, 1), ("fintech", 1, 1, 0)],
    )


@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["automaton", "joined"])
def test_custom_taxonomy_matches_brute_force_reference(spark, max_broadcast):
    rng = random.Random(3)

    def make_random_text(length_bound: int) -> str:
        return "".join(rng.choices("abÉé 🚀", k=rng.randrange(length_bound)))

    rules = [
        (make_random_text(5), rng.choice("xyzÄ"), rng.randrange(3)) for _ in range(30)
    ] + [(None, "x", 0)]
    titles = [make_random_text(15) for _ in range(300)] + [None]

    def compute_expected_row(title):
        matches = [
            (p, s, k.lower())
            for k, s, p in rules
            if k and k.lower() in (title or "").lower()
        ]
        _, sector, keyword = min(matches, default=(0, "other", None))
        return title, sector, keyword, len({match[1] for match in matches})

    titles_df = make_dataframe(spark, "title string", [(title,) for title in titles])
    tagged_df = tag_custom_sector(
        titles_df, make_dataframe(spark, "sector_keywords", rules * 2), max_broadcast
    )
    assert_same_rows(tagged_df, map(compute_expected_row, titles))


def test_custom_taxonomy_without_keywords(spark):
    titles_df = make_dataframe(spark, "title string", [("a",)])
    tagged_df = tag_custom_sector(
        titles_df, make_dataframe(spark, "sector_keywords", [])
    )
    assert collect_rows(tagged_df) == [("a", "other", None, 0)]
