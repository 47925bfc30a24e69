"""Column expressions and joins shared by the corpus operators. None use Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.operators.lookup import Lookup, SparseLookup


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count regex matches in ``text``, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(pattern))).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reuses it."""
    return F.transform(F.array(value), func)[0]


def document_key() -> Column:
    """Build a non-null composite key that distinguishes documents with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def uniform_draw(seed: int) -> Column:
    """Return a uniform value in (0, 1) per document, deterministic across runs and retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return (bits + 0.5) / 2.0**52


def join_by_key(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    how: str = "left",
    sparse: bool = True,
) -> DataFrame:
    """Join ``df`` on ``join_key`` to a lookup table with a unique ``key`` column.

    Other lookup columns replace same-named columns in ``df``. The table is broadcast if its
    measured size is small; otherwise hot keys are spread across all tasks. Set ``sparse`` when
    most rows have no match, so it is worth excluding them from the shuffle.
    """
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    keyed_df = df.select("*", join_key).toDF(*aliases, "key")
    lookup = SparseLookup(lookup_df, "key") if sparse else Lookup(lookup_df, "key")
    joined_df = lookup.join_onto(keyed_df, spread_by="key", how=how)
    right_cols = [name for name in joined_df.columns if name not in (*aliases, "key")]
    left_cols = [
        (alias, name)
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in right_cols
    ]
    return joined_df.select(
        *(F.col(alias).alias(name) for alias, name in left_cols), *right_cols
    )
