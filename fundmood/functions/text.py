"""Unicode-aware text handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus U+001C to U+001F, as a string and as a regex character class body.
WHITESPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())
SPACE_CLASS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Placeholder title that the news service returns for removed articles.
REMOVED_TITLE = "[Removed]"


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes U+0020."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def full_text(title: Column | str, description: Column | str) -> Column:
    """Concatenate the title and description with a space so that phrases can match across both."""
    return F.concat(null_to_empty(title), F.lit(" "), null_to_empty(description))


def enclose(prefix: str, text: Column | str, suffix: str) -> Column:
    """Wrap the text in a literal prefix and suffix, preserving nulls."""
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase alphanumeric words, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def name_key(name: Column | str) -> Column:
    """Normalize a name to lowercase, space-separated words without punctuation."""
    return F.array_join(words(name), " ")


def is_usable_title(stripped_title: Column | str) -> Column:
    """Check that a stripped title is not null, empty or ``REMOVED_TITLE``. Never returns null."""
    return ~null_to_empty(stripped_title).isin("", REMOVED_TITLE)


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a compact shuffle key."""
    return F.unhex(F.sha2(text, 256))
