"""I-Match document fingerprints with lexicon randomisation.

Based on Chowdhury et al. (2002) and Kolcz, Chowdhury and Alspector (2004). The lexicon holds terms
within an inverse document frequency (IDF) range: more common terms are uninformative, and rarer
ones are mostly noise. A signature is the hash of a text's sorted distinct terms within the lexicon
or a random subset of it. An edit changes only the signatures whose subsets contain an edited term.
Terms shared by a large cluster of near-duplicates are too common for the lexicon, so a signature
with no lexicon terms falls back to the text's other terms. Uses only Spark expressions.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.functions.text import null_to_empty
from fundmood.llm.columns import bind, join_by_key
from fundmood.operators.lookup import Lookup
from fundmood.sources.scratch import checkpoint_and_sum

# Corresponds to document frequencies from about 1 in 20 to 1 in 22,000.
IDF_BAND = (3.0, 10.0)

# Number of times the lexicon is halved for each subset. Sparse subsets tolerate large edits to
# long texts, while dense subsets still contain terms from short texts.
SUBSET_HALVINGS = tuple(halvings for halvings in range(1, 13) for _ in range(4))

# With fewer lexicon terms than this, unrelated texts could match by chance.
MIN_TERMS = 5

# Unrelated texts often share a single common term, so one term is not enough for a signature.
_MIN_OTHER_TERMS = 2

_TERM = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR = ":"


def build_lexicon(
    docs_df: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hash (``term``) and ``idf`` of each term whose ln(N / df) is within ``idf_band``.

    Terms are lowercased runs of letters and digits. Texts with the same term set count as one
    document. The upper IDF bound keeps the lexicon from growing with the corpus.
    """
    term_sets_df = docs_df.select(_term_set())
    counts_df = term_sets_df.groupBy("all_terms").count().toDF("key", "copies")
    counts_df, n_distinct = checkpoint_and_sum(counts_df, F.lit(1))
    # Weight duplicates by 1 / copies to avoid shuffling the term sets for deduplication.
    joined_df = join_by_key(
        term_sets_df, F.col("all_terms"), counts_df.filter(F.col("copies") > 1)
    )
    weight = 1 / F.coalesce("copies", F.lit(1))
    weights_df = joined_df.select(
        F.explode("terms").alias("term"), weight.alias("vote")
    )
    frequencies_df = weights_df.groupBy("term").agg(
        F.rint(F.sum("vote")).alias("count")
    )
    idf = F.log(F.lit(n_distinct) / F.col("count"))
    return frequencies_df.select("term", idf.alias("idf")).filter(
        F.col("idf").between(*idf_band)
    )


def fingerprint(
    docs_df: DataFrame,
    lexicon_df: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    subset_halvings: Sequence[int] = SUBSET_HALVINGS,
    seed: int = 0,
) -> DataFrame:
    """Return ``key_cols`` and a ``fingerprint`` of colon-separated hex signatures for each text.

    The first signature covers the full lexicon, and texts that share it are I-Match duplicates.
    With fewer than ``MIN_TERMS`` lexicon terms it falls back to all terms in the text, so null,
    empty and other texts without terms share one fingerprint. Each remaining signature covers the
    text's lexicon terms in one subset. If there are none, it uses the text's other terms in that
    subset, or is empty if there are fewer than two. Texts that match within a subset therefore
    share its signature, regardless of how many duplicates the corpus contains. Rows with identical
    keys and terms are deduplicated; keys may be null.
    """
    aliases = [f"key_{i}" for i in range(len(key_cols))]
    term_sets_df = docs_df.select(*key_cols, _term_set()).toDF(
        *aliases, "terms", "all_terms"
    )
    # Only a text's first row holds the full term set. That row exists even if the set is empty.
    terms_df = term_sets_df.select(
        *aliases, "all_terms", F.inline(F.arrays_zip("terms", F.array("terms")))
    )
    terms_df = terms_df.toDF(*aliases, "all_terms", "term", "whole")
    lexicon_lookup = Lookup(lexicon_df.select("term", "idf"), "term")
    terms_df = lexicon_lookup.join_onto(terms_df, spread_by="all_terms", how="left")

    in_lexicon = F.col("idf").isNotNull()
    doc_terms_df = (
        terms_df.filter(in_lexicon | F.col("whole").isNotNull())
        .groupBy("all_terms", *aliases)
        .agg(
            F.sort_array(F.collect_set(F.when(in_lexicon, F.col("term")))).alias(
                "terms"
            ),
            F.first("whole", ignorenulls=True).alias("whole"),
        )
    )

    rng = random.Random(seed)
    primary = F.coalesce(
        F.when(F.size("terms") >= MIN_TERMS, F.xxhash64("terms")), "all_terms"
    )
    secondary = [
        _subset_signature("terms", "whole", halvings, rng)
        for halvings in subset_halvings
    ]
    signatures = F.lower(F.concat_ws(_SEPARATOR, F.hex(primary), *secondary))
    return doc_terms_df.select(*aliases, signatures).toDF(*key_cols, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of equal signatures, ignoring those empty in both; nulls propagate."""

    def compare(a: Column, b: Column) -> Column:
        return F.when((a != "") | (b != ""), a == b)

    matches = F.zip_with(F.split(left, _SEPARATOR), F.split(right, _SEPARATOR), compare)
    return bind(
        F.array_compact(matches),
        lambda flags: F.array_size(F.array_remove(flags, False)) / F.array_size(flags),
    )


def _term_hashes() -> Column:
    """Return the hashes of the distinct terms in ``text``."""
    terms = F.regexp_extract_all(F.lower(null_to_empty("text")), F.lit(_TERM), 0)
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def _term_set() -> Column:
    """Generate ``terms`` (sorted term hashes of ``text``) and ``all_terms`` (that array's hash)."""

    def with_hash(terms: Column) -> Column:
        return F.array(
            F.struct(terms.alias("terms"), F.xxhash64(terms).alias("all_terms"))
        )

    return F.inline(bind(F.sort_array(_term_hashes()), with_hash))


def _subset_signature(
    lexicon_col: str, fallback_col: str, halvings: int, rng: random.Random
) -> Column:
    """Compute a signature over the terms whose hashes match a random bit pattern."""
    mask = sum(1 << bit for bit in rng.sample(range(63), halvings))
    pattern = rng.getrandbits(63) & mask

    def hash_subset(terms_col: str, min_terms: int) -> Column:
        subset = F.filter(terms_col, lambda term: term.bitwiseAND(mask) == pattern)
        return bind(
            subset, lambda arr: F.when(F.size(arr) >= min_terms, F.hex(F.xxhash64(arr)))
        )

    return F.coalesce(
        hash_subset(lexicon_col, 1),
        hash_subset(fallback_col, _MIN_OTHER_TERMS),
        F.lit(""),
    )
