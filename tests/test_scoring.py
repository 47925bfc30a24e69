"""Test sentiment scores against hand-calculated values and a pure Python reference."""

from __future__ import annotations

import math
import random
import string

import pytest
from pyspark.sql import functions as F

from fundmood.functions.measures import sentiment_label
from fundmood.operators.sentiment import (
    enrich_headlines,
    score_sentiment,
    score_with_full_rules,
)
from fundmood.sources.word_list import read_word_list
from tests.support import (
    LEXICON,
    assert_same_rows,
    make_dataframe,
    collect_rows,
    utc_datetime,
)


def normalize_score(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def compute_reference_score(title: str) -> float:
    def apply_boost(value, boost):
        return value + math.copysign(1, value) * boost if value else 0.0

    lexicon_by_token = {token: (kind, valence) for token, kind, valence in LEXICON}
    token_pairs = [(raw.strip(string.punctuation), raw) for raw in title.split()]
    tokens = [stripped if len(stripped) >= 3 else raw for stripped, raw in token_pairs]
    keys = [token.lower() for token in tokens]
    total = 0.0
    for position, key in enumerate(keys):
        kind, value = lexicon_by_token.get(key, (None, None))
        if kind != "word":
            continue
        if tokens[position].isupper() and not all(token.isupper() for token in tokens):
            value = apply_boost(value, 0.733)
        for preceding_key, weight in zip(reversed(keys[:position]), (1, 0.95, 0.9)):
            modifier = lexicon_by_token.get(preceding_key, (None,))[0]
            value = apply_boost(
                value, {"booster": 1, "dampener": -1}.get(modifier, 0) * 0.293 * weight
            )
            value *= -0.74 if modifier == "negator" else 1
        if "but" in keys:
            value *= 0.5 if position < keys.index("but") else 1.5
        total += value
    question_marks = title.count("?")
    emphasis = 0.292 * min(title.count("!"), 4) + (
        0.96 if question_marks > 3 else 0.18 * question_marks * (question_marks > 1)
    )
    return normalize_score(apply_boost(round(total, 9), emphasis))


def score_titles(spark, titles, scorer, lexicon, **options) -> dict:
    titles_df = make_dataframe(spark, "title string", [(title,) for title in titles])
    scored_rows = collect_rows(
        scorer(titles_df, lexicon, **options), "title", "sentiment_score"
    )
    assert len(scored_rows) == len(titles)
    return dict(scored_rows)


def test_scoring_rules_match_hand_calculated_values(spark, lexicon):
    expected = {
        "good": 0.4588,
        "very good": 0.5095,
        "GOOD news": 0.5766,
        "GOOD NEWS": 0.4588,
        "good!!": 0.5550,
        "not good": -0.3570,
        "not at all that good": 0.4588,
        "good but bad": -0.4588,
        "steady": 0.0258,
        "slightly steady": -0.0498,
        "good bad!": 0.0,
        "news!!": 0.0,
        "": 0.0,
        None: 0.0,
    }
    assert score_titles(spark, expected, score_sentiment, lexicon) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("max_inline_tokens", [100, 0], ids=["inline", "joined"])
def test_random_title_scores_match_reference(
    spark, lexicon, either_join, max_inline_tokens
):
    rng = random.Random(1)
    vocabulary = [token for token, _, _ in LEXICON] + ["but", "a", "24", "Acme", "雲"]

    def make_random_token() -> str:
        word = rng.choice([str, str, str.upper, str.title])(rng.choice(vocabulary))
        prefix, suffix = rng.choices(["", "", "", "", "!", "?", '"', "...", "“"], k=2)
        return prefix + word + suffix + rng.choice("    \t\n\xa0\x1d \u200b")

    titles = [
        "".join(make_random_token() for _ in range(rng.randrange(12)))
        for _ in range(3000)
    ]
    actual = score_titles(
        spark, titles, score_sentiment, lexicon, max_inline_tokens=max_inline_tokens
    )
    assert actual == pytest.approx(
        {title: compute_reference_score(title) for title in titles}, abs=1e-6
    )


def test_empty_lexicon_scores_zero(spark, lexicon):
    assert score_titles(spark, ["good"], score_sentiment, lexicon.limit(0)) == {
        "good": 0.0
    }


def test_scoring_supports_arbitrary_column_names(spark, lexicon):
    df = make_dataframe(
        spark, "text string, `the.tokens` string, place int", [("bad", "good", 7)]
    )
    [(score,)] = collect_rows(
        score_sentiment(df, lexicon, "the.tokens"), "sentiment_score"
    )
    assert score == pytest.approx(0.4588)


def test_label_thresholds_are_inclusive(spark):
    scores_df = make_dataframe(
        spark, "score float", [(0.05,), (0.0499,), (-0.0499,), (-0.05,)]
    )
    labels = [
        label
        for (label,) in collect_rows(scores_df.select(sentiment_label(F.col("score"))))
    ]
    assert labels == ["positive", "neutral", "neutral", "negative"]


def test_enrich_preserves_rows_and_overwrites_ingested_at(spark, lexicon):
    headlines_df = make_dataframe(
        spark, "title string, sector string, ingested_at string", [(None, "x", "y")] * 2
    )
    expected_row = (None, 0.0, "neutral", "other", "2024-03-10 02:30:00")
    assert (
        collect_rows(
            enrich_headlines(headlines_df, lexicon, utc_datetime(2024, 3, 10, 2, 30))
        )
        == [expected_row] * 2
    )


def test_full_rules_handle_idioms_special_words_and_emoji(spark):
    extra_words = [
        ("no", -1.2),
        ("kind", 2.4),
        ("death", -2.9),
        ("rocket", 1.0),
        ("bomb", -2.2),
    ]
    lexicon_df = make_dataframe(
        spark, "sentiment_lexicon", LEXICON + [(t, "word", v) for t, v in extra_words]
    )
    raw_scores = {
        "very good": 2.293,
        "VERY good": 2 + 0.293 + 0.733,
        "no": -1.2,
        "no good": 2 * -0.74,
        "never so good": 2 * 1.25,
        "never good": 2 * -0.74,
        "least good": 2 * -0.74,
        "at least good": 2,
        "wasn't good": 2 * -0.74,
        "kind": 2.4,
        "kind of good": 2 - 0.293,
        "a kiss of death": -1.5,
        "a bomb": -2.2,
        "it is the bomb": 3,
        "Acme🚀🚀\nwins": 4.5,
        None: 0,
    }
    expected = {title: normalize_score(total) for title, total in raw_scores.items()}
    assert score_titles(
        spark, raw_scores, score_with_full_rules, lexicon_df
    ) == pytest.approx(expected, abs=1e-6)


def test_full_rules_match_reference_without_special_words(spark, lexicon):
    rng = random.Random(2)
    vocabulary = ["good", "BAD", "very", "slightly", "not", "but", "wins!", "Acme??"]
    titles = [" ".join(rng.choices(vocabulary, k=rng.randrange(9))) for _ in range(500)]
    actual = score_titles(spark, titles, score_with_full_rules, lexicon)
    assert actual == pytest.approx(
        {title: compute_reference_score(title) for title in titles}, abs=1e-6
    )


def test_word_list_is_parsed_into_lexicon(spark, tmp_path):
    (tmp_path / "words.txt").write_text(
        'Good\t2\t0.5\t[2, 2]\ngood\t1\n":(\t-1\nnot\t-1\nbroken\n'
    )
    lexicon_df = read_word_list(spark, str(tmp_path))
    assert_same_rows(
        lexicon_df.filter("kind = 'word' OR token = 'not'"),
        [("good", "word", 1.5), ('":(', "word", -1.0), ("not", "negator", None)],
    )
