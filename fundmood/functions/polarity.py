"""Rule-based sentiment scoring for short texts, implemented in Spark SQL over token arrays.

The rules cover all-caps, degree modifiers, negation, contrast and punctuation, following Hutto and
Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text" (2014).
They are evaluated per row, so scoring needs neither a shuffle nor a Python worker.

The expressions reference ``text`` and three parallel arrays: ``tokens``, their lowercased
``keys``, and their lexicon ``entries`` (null for tokens not in the lexicon). Entries for
sentiment words have a ``valence``; all other entries have a ``modifier`` type.
"""

from __future__ import annotations

import string

from fundmood.functions.sql_text import let, quote_literal
from fundmood.functions.text import SPACE_CLASS

# Scoring rule weights.
ALL_CAPS_BOOST = 0.733
DEGREE_MODIFIER_BOOST = 0.293
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_SHIFT, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_SHIFT, MANY_QUESTIONS_SHIFT = 0.18, 0.96
NORMALIZATION_ALPHA = 15

# Distance and weight of each preceding token that can modify a word, nearest first.
LOOKBACK_WEIGHTS_SQL = "array({})".format(
    ", ".join(
        f"({n} AS distance, {w}D AS weight)" for n, w in enumerate(DISTANCE_WEIGHTS, 1)
    )
)

# Tokens are whitespace-delimited. Leading and trailing punctuation is stripped only if the
# remaining core has at least three characters, which preserves emoticons.
_NON_SPACE_CHAR = f"[^{SPACE_CLASS}]"
_TOKEN_EDGE_CHAR = rf"[^\p{{Punct}}{SPACE_CLASS}]"
_TOKEN_CORE = f"{_TOKEN_EDGE_CHAR}{_NON_SPACE_CHAR}+{_TOKEN_EDGE_CHAR}"
_ASCII_WORD = (
    f"[{string.ascii_letters}]++(?![^ ])"  # Fast path for the most common case
)
_TOKEN_PATTERN = quote_literal(
    rf"(?:\p{{Punct}}++(?={_TOKEN_CORE}))?({_ASCII_WORD}|{_TOKEN_CORE}|{_NON_SPACE_CHAR}+){_NON_SPACE_CHAR}*+ ?"
)
_ALL_CAPS_PATTERN = quote_literal(r"\A(?=\P{Ll}*+\z)\P{Lu}*+\p{Lu}")


def tokenize(text: str) -> str:
    """Build SQL that tokenizes text, preserving case and stripping outer ASCII punctuation."""
    return f"regexp_extract_all({text}, {_TOKEN_PATTERN}, 1)"


def shift_away_from_zero(value: str, shift: str) -> str:
    """Build SQL that shifts a value away from zero, or toward and possibly past it if shift < 0."""
    return f"({value} + signum({value}) * ({shift}))"


def all_caps_boost(index: str) -> str:
    """Build SQL for the all-caps boost of the token at ``index``; 0 if every token is all caps."""
    return f"""if(
        mixed_case AND tokens[{index}] != keys[{index}] AND tokens[{index}] RLIKE {_ALL_CAPS_PATTERN},
        {ALL_CAPS_BOOST}D, 0D
    )"""


# Valence of ``entry`` at token index ``place``, adjusted for all-caps and preceding modifiers.
CONTEXTUAL_VALENCE_SQL = f"""aggregate(
    {LOOKBACK_WEIGHTS_SQL},
    {shift_away_from_zero("entry.valence", all_caps_boost("place"))},
    (value, back) -> CASE get(entries, place - back.distance).modifier
        WHEN 'booster' THEN {shift_away_from_zero("value", f"{DEGREE_MODIFIER_BOOST}D * back.weight")}
        WHEN 'dampener' THEN {shift_away_from_zero("value", f"-{DEGREE_MODIFIER_BOOST}D * back.weight")}
        WHEN 'negator' THEN value * {NEGATION_FACTOR}D
        ELSE value
    END
)"""

_CONTRAST_WEIGHT = f"""CASE
    WHEN turn < 0 OR place = turn THEN 1D
    WHEN place < turn THEN {BEFORE_CONTRAST}D
    ELSE {AFTER_CONTRAST}D
END"""

_MARK_COUNT_TEMPLATE = (
    "if(contains(text, '{mark}'), length(text) - length(replace(text, '{mark}')), 0)"
)
_PUNCTUATION_BOOST = let(
    f"""least(cries, {MAX_EXCLAMATIONS}) * {EXCLAMATION_SHIFT}D + CASE
        WHEN questions < 2 THEN 0D
        WHEN questions <= 3 THEN questions * {QUESTION_SHIFT}D
        ELSE {MANY_QUESTIONS_SHIFT}D
    END""",
    cries=_MARK_COUNT_TEMPLATE.format(mark="!"),
    questions=_MARK_COUNT_TEMPLATE.format(mark="?"),
)


def compound_score(word_rule: str = CONTEXTUAL_VALENCE_SQL) -> str:
    """Build SQL for the compound score: a 32-bit float in [-1, 1], rounded to four decimals."""
    valences = f"""transform(
        entries, (entry, place) -> if(entry.valence IS NULL, 0D, {word_rule} * {_CONTRAST_WEIGHT})
    )"""
    return let(
        f"float(rint(strength / sqrt(strength * strength + {NORMALIZATION_ALPHA}) * 1e4) / 1e4 + 0D)",
        mixed_case=f"NOT forall(tokens, token -> token RLIKE {_ALL_CAPS_PATTERN})",
        turn="array_position(keys, 'but') - 1",
        total=f"rint(aggregate({valences}, 0D, (so_far, value) -> so_far + value) * 1e9) / 1e9",
        strength=f"if(total = 0, 0D, {shift_away_from_zero('total', _PUNCTUATION_BOOST)})",
    )
