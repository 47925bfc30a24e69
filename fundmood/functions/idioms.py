"""Sentiment rules for idioms, special-case words and emoji, extending those in ``polarity``."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmood.functions.polarity import (
    DEGREE_MODIFIER_BOOST,
    LOOKBACK_WEIGHTS_SQL,
    NEGATION_FACTOR,
    shift_away_from_zero,
    all_caps_boost,
)
from fundmood.functions.sql_text import quote_identifier, let, quote_literal

# Phrases whose valence overrides that of any lexicon word they contain.
IDIOMS = {
    "the bomb": 3.0,
    "bad ass": 1.5,
    "bus stop": 0.0,
    "yeah right": -2.0,
    "kiss of death": -1.5,
    "to die for": 3.0,
    "beating heart": 3.1,
    "broken heart": -2.9,
}

# "never so good" is stronger than "good" by this factor.
NEVER_SO_FACTOR = 1.25

# Unicode blocks for symbols, dingbats and pictographs.
EMOJI_BLOCKS = (range(0x2600, 0x27C0), range(0x1F300, 0x1FB00))


def build_idiom_word_rule(idioms: Mapping[str, float] = IDIOMS) -> str:
    """Build a per-word SQL rule for ``score_sentiment`` that also handles these special cases.

    * "no" and "least" negate, but "at least" and "without doubt" do not; "never so" intensifies.
    * Any token ending in "n't" negates, and all-caps degree modifiers have a stronger effect.
    * "kind of", "sort of" and "just enough" dampen; "kind" in "kind of" and a negating "no" score 0.
    * A word inside one of the ``idioms`` takes the idiom's valence.
    """
    is_function_word = f"""
        {_key_at_offset(0)} = 'kind' AND {_key_at_offset(1)} = 'of'
        OR {_key_at_offset(0)} = 'no' AND get(entries, place + 1).valence IS NOT NULL
    """
    follows_no = f"""
        'no' IN ({_key_at_offset(-1)}, {_key_at_offset(-2)}) OR {_key_at_offset(-3)} = 'no' AND {_key_at_offset(-1)} IN ('or', 'nor')
    """
    degree_boost = (
        f"({DEGREE_MODIFIER_BOOST}D + {all_caps_boost('other')}) * back.weight"
    )
    modified_valence = let(
        f"""CASE
            WHEN pair IN ('never so', 'never this') THEN value * {NEVER_SO_FACTOR}D
            WHEN pair = 'without doubt' THEN value
            WHEN pair IN ('kind of', 'sort of', 'just enough')
                THEN {shift_away_from_zero("value", f"-{DEGREE_MODIFIER_BOOST}D")}
            WHEN modifier = 'booster' THEN {shift_away_from_zero("value", degree_boost)}
            WHEN modifier = 'dampener' THEN {shift_away_from_zero("value", f"-{degree_boost}")}
            WHEN modifier = 'negator' OR endswith(get(keys, other), {quote_literal("n't")})
                THEN value * {NEGATION_FACTOR}D
            ELSE value
        END""",
        other="place - back.distance",
        modifier="get(entries, other).modifier",
        pair="if(back.distance > 1, get(keys, other) || ' ' || get(keys, other + 1), NULL)",
    )
    follows_least = f"{_key_at_offset(-1)} = 'least' AND coalesce({_key_at_offset(-2)}, '') NOT IN ('at', 'very')"
    non_idiom_valence = let(
        f"""aggregate({LOOKBACK_WEIGHTS_SQL}, {shift_away_from_zero("plain", all_caps_boost("place"))}, (value, back) -> {modified_valence})
            * if({follows_least}, {NEGATION_FACTOR}D, 1D)""",
        plain=f"entry.valence * if({follows_no}, {NEGATION_FACTOR}D, 1D)",
    )
    idiom_cases = " ".join(
        f"WHEN {_is_in_phrase(phrase)} THEN {valence}D"
        for phrase, valence in idioms.items()
    )
    return f"CASE WHEN {is_function_word} THEN 0D {idiom_cases} ELSE {non_idiom_valence} END"


def replace_emoji_with_names(text_col: str) -> Column:
    """Replace each emoji with its Unicode name so that it can be scored as text."""
    emoji_ranges = "".join(
        rf"\x{{{block[0]:x}}}-\x{{{block[-1]:x}}}" for block in EMOJI_BLOCKS
    )
    name_lookups = []
    for block in EMOJI_BLOCKS:
        block_names = ";".join(
            f" {unicodedata.name(chr(code), '').lower()} " for code in block
        )
        name_lookups.append(
            f"get(split({quote_literal(block_names)}, ';'), ascii(piece) - {block[0]})"
        )
    segments = f"regexp_extract_all({quote_identifier(text_col)}, {quote_literal(f'[^{emoji_ranges}]+|.')}, 0)"
    replaced_segments = (
        f"transform({segments}, piece -> coalesce({', '.join(name_lookups)}, piece))"
    )
    return F.array_join(F.expr(replaced_segments), "")


def _key_at_offset(offset: int) -> str:
    return f"get(keys, place + {offset})"


def _is_in_phrase(phrase: str) -> str:
    """Build a SQL predicate for whether the token at index ``place`` is part of a phrase match."""
    words = phrase.split()
    match_conditions = (
        " AND ".join(
            f"{_key_at_offset(i - anchor_index)} = {quote_literal(word)}"
            for i, word in enumerate(words)
        )
        for anchor_index in range(len(words))
    )
    return " OR ".join(match_conditions)
