"""Synthetic data and helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """key salt key_hash column_0 count size copies target draw rank row node words
    term terms place start hash spans N_Hit fingerprint label metadata values group score
    quality_score lang_pred n_tokens digest payload original part messages pieces""".split()

VERY_LONG_TEXT = " ".join(f"w{n % 7919}" for n in range(60_000))

# Null, empty, blank, very long and duplicate texts with null, duplicate and boundary-value IDs.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "twice the very same row"),
    (9004, "twice the very same row"),
    (9004, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "İ ΟΔΟΣ \U0001f600 nul\x00byte no break 漢字"),
    (2**63 - 1, VERY_LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_fields: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any extra fields and ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(["doc_id long", "text string", *extra_fields])
    return with_conflicting_columns(make_dataframe(spark, schema, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def prose(rng: random.Random, words: int, syllables: Sequence[str] = ()) -> str:
    """Generate sentences of random synthetic words."""
    syllables = syllables or "ba de fi go hu ka le mi no pu ra se ti vo".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def uses_python_udf(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow", plan))
