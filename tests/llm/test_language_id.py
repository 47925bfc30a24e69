"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from fundmood.llm.language_id import (
    fit_language_filters,
    hash_ngrams,
    identify_language,
)
from tests.llm.support import EDGE_CASE_DOCS, documents, prose
from tests.support import assert_same_rows, collect_rows


def make_synthetic_languages(
    rng: random.Random, num_languages: int
) -> dict[str, list[str]]:
    alphabets = [string.ascii_lowercase] * (num_languages - 2) + [
        "абвгдежзик",
        "山川日月木水火土",
    ]
    return {
        f"l{number}": ["".join(rng.choices(alphabet, k=2)) for _ in range(12)]
        for number, alphabet in enumerate(alphabets)
    }


def test_held_out_accuracy_with_more_languages_than_bits_in_a_byte(spark):
    rng = random.Random(13)
    languages = make_synthetic_languages(rng, 11)
    rows = [
        (n, prose(rng, 40, languages[name]), name)
        for n, name in enumerate([*languages] * 30)
    ]
    mixed_language_text = (
        prose(rng, 500, languages["l0"]) + " " + prose(rng, 30_000, languages["l9"])
    )
    held_out = [*rows[220:], (0, mixed_language_text.upper(), "l9")]
    mislabelled = [(0, rows[0][1], "l1"), (0, rows[2][1], None)]

    filters = fit_language_filters(
        documents(spark, rows[:220] + mislabelled, "lang string")
    )
    predictions_df = identify_language(
        documents(spark, held_out, "lang string"), filters
    )
    assert predictions_df.filter(
        "lang_pred != lang OR lang_score NOT BETWEEN 0.7 AND 1"
    ).isEmpty()


def test_false_positive_correction_removes_saturated_filter_bias(spark):
    rng = random.Random(14)
    large_vocab_text = prose(rng, 1_500, string.ascii_lowercase)
    small_vocab_text = prose(rng, 1_500, "αβγ")
    docs_df = documents(
        spark,
        [(1, large_vocab_text, "rich"), (2, small_vocab_text, "poor")],
        "lang string",
    )
    filters = fit_language_filters(docs_df, cells=4_096)
    saturated_index = filters.languages.index("rich")

    member_masks = filters.containing(
        hash_ngrams(pa.array(large_vocab_text.split()))[1]
    )
    non_member_masks = filters.containing(
        np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    )
    assert (member_masks >> saturated_index & 1).all() and filters.false_positives[
        saturated_index
    ] > 0.5
    measured_rate = (non_member_masks >> saturated_index & 1).mean()
    assert measured_rate == pytest.approx(
        filters.false_positives[saturated_index], abs=0.02
    )

    mostly_unknown_text = (
        prose(rng, 100, "αβγ") + " " + prose(rng, 400, "абвгдежзиклмнопрст")
    )
    prediction = filters.identify(pa.array([mostly_unknown_text]))
    assert prediction["lang_pred"][0] == "poor" and prediction["lang_score"][0] < 0.3


def test_edge_case_rows(spark):
    non_alphabetic_rows = [(1, "12 + 34 = 46 😀"), (2, "́ ½")]
    docs_df = documents(
        spark,
        [(*row, "only") for row in EDGE_CASE_DOCS + non_alphabetic_rows],
        "lang string",
    )
    predictions_df = identify_language(docs_df, fit_language_filters(docs_df))
    expected = [
        (text, "only" if any(map(str.isalpha, text or "")) else "und", "extra")
        for _, text in EDGE_CASE_DOCS + non_alphabetic_rows
    ]
    assert_same_rows(predictions_df.select("text", "lang_pred", "score"), expected)
    assert predictions_df.filter("lang_pred = 'und' AND lang_score != 0").isEmpty()


def test_unknown_script_falls_back_to_largest_language_with_zero_score(spark):
    docs_df = documents(
        spark, [(1, "ab", "x"), (2, "cd cd", "y"), (3, "ξψ", None)], "lang string"
    )
    predictions_df = identify_language(
        docs_df.filter("doc_id = 3"), fit_language_filters(docs_df)
    )
    assert collect_rows(predictions_df, "lang_pred", "lang_score") == [("y", 0.0)]
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_filters(docs_df, max_languages=1)


def test_empty_table(spark):
    filters = fit_language_filters(documents(spark, [], "lang string"))
    assert identify_language(documents(spark, []), filters).isEmpty()
    for text in ("words", None):
        predictions_df = identify_language(documents(spark, [(1, text)]), filters)
        assert collect_rows(predictions_df, "lang_pred", "lang_score") == [("und", 0.0)]
