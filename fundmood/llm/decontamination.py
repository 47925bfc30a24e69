"""Benchmark decontamination: find and remove benchmark passages from training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
Benchmark items are split into n-grams of ``ngram_size`` words; a shorter item is a single n-gram.
The n-gram hashes are broadcast and checked at every position of every document during the scan.
Only the few candidate matches leave the scan task, and these are verified by exact comparison.
Uses only Spark expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.functions.text import null_to_empty
from fundmood.llm.columns import (
    bind,
    count_matches,
    document_key,
    join_by_key,
    lower_ascii,
)
from fundmood.operators.lookup import Lookup
from fundmood.sources.scratch import checkpoint

WINDOW_WORDS = 10
HASHES_PER_SCAN = 2_000_000

# All non-alphanumeric ASCII characters. Java regex matches listed characters with a single table
# lookup, whereas it tests ranges sequentially, through nested calls, for every input character.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS_PATTERN = f"\\G[{_SEPARATORS}]*+{_WORD_PATTERN}[{_SEPARATORS}]*"


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` to every document.

    ``spans`` holds the maximal word ranges covered by matching n-grams, as 1-based ``first`` and
    ``last`` positions, and ``n_hit`` is their total word count. ``item_ids`` holds the sorted,
    distinct IDs of the matching rows in ``benchmark_df`` (``item_id``, ``text``).

    Each broadcast is limited to roughly ``hashes_per_scan`` hashes; a larger benchmark takes
    multiple scans with the same result. Null and empty texts in either input have no words. Items
    with a null ID still match but are omitted from ``item_ids``. Duplicate documents get identical
    results, and an empty benchmark produces no matches.
    """
    matches_df = _find_contamination(docs_df, benchmark_df, ngram_size, hashes_per_scan)
    # Count words before the join so reports that drop the text column never shuffle it.
    counted_df = docs_df.withColumn("n_words", count_matches("text", _WORD_PATTERN))
    return join_by_key(counted_df, document_key(), matches_df).withColumns(
        {
            "n_hit": F.zeroifnull("n_hit"),
            "spans": F.coalesce("spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that ``mark_contamination`` would flag, leaving the rest unchanged."""
    matches_df = _find_contamination(docs_df, benchmark_df, ngram_size, HASHES_PER_SCAN)
    return join_by_key(docs_df, document_key(), matches_df.select("key"), "left_anti")


def remove_spans(marked_df: DataFrame) -> DataFrame:
    """Remove the words in ``spans`` and their trailing separators from ``text``.

    All other characters are preserved. Text without spans, including null, is unchanged.
    """

    def join_clean_words(words: Column) -> Column:
        starts = F.array_prepend(F.transform("spans", lambda span: span["last"] + 1), 1)
        ends = F.array_append(F.col("spans")["first"], F.size(words) + 1)
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    words = F.regexp_extract_all("text", F.lit(_WORD_WITH_SEPARATORS_PATTERN), 0)
    cleaned = F.when(F.size("spans") > 0, bind(words, join_clean_words)).otherwise(
        F.col("text")
    )
    return marked_df.withColumn("text", cleaned)


def _find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int, hashes_per_scan: int
) -> DataFrame:
    """Return ``key``, ``n_hit``, ``spans`` and ``item_ids`` for each contaminated document."""
    if ngram_size < 1:
        raise ValueError("window_words must be at least 1")
    ngram_lookup = Lookup(_build_benchmark_ngrams(benchmark_df, ngram_size), "ngram")
    candidates_df = _find_candidate_ngrams(docs_df, ngram_lookup.table, hashes_per_scan)
    verified_df = ngram_lookup.join_onto(candidates_df, spread_by="key")

    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    matches_df = verified_df.groupBy("key").agg(
        _sorted_union(positions).alias("positions"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )
    n_hit = F.size("positions").cast("long").alias("n_hit")
    return matches_df.select(
        "key", n_hit, _consecutive_runs(F.col("positions")).alias("spans"), "item_ids"
    )


def _build_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct benchmark ``ngram`` with its ``hash``, ``length`` and ``item_ids``."""
    items_df = benchmark_df.select("item_id", _tokenize().alias("words"))
    length = F.greatest(F.lit(1), F.least(F.size("words"), F.lit(ngram_size)))
    return (
        _explode_ngrams(items_df.withColumn("length", length))
        .groupBy("ngram", "hash", "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_ngrams(
    docs_df: DataFrame, item_ngrams_df: DataFrame, hashes_per_scan: int
) -> DataFrame:
    """Return the document n-grams whose hash matches a benchmark n-gram."""
    ngram_count, lengths = item_ngrams_df.agg(
        F.count("*"), F.collect_set("length")
    ).first()

    def expand_by_length(document: Column) -> Column:
        ngram_lengths = F.lit(sorted(lengths)).cast("array<int>")
        return F.transform(
            ngram_lengths, lambda length: document.withField("length", length)
        )

    document = F.struct(document_key().alias("key"), _tokenize().alias("words"))
    doc_ngrams_df = _explode_ngrams(
        docs_df.select(F.inline(bind(document, expand_by_length)))
    )

    n_scans = max(1, math.ceil(ngram_count / hashes_per_scan))
    candidate_dfs = []
    for scan in range(n_scans):
        hashes_df = item_ngrams_df.filter(
            F.pmod("hash", F.lit(n_scans)) == scan
        ).select("hash")
        matched_df = doc_ngrams_df.join(F.broadcast(hashes_df), "hash", "left_semi")
        candidate_dfs.append(checkpoint(matched_df.select("key", "start", "ngram")))
    return reduce(DataFrame.union, candidate_dfs)


def _tokenize() -> Column:
    return F.regexp_extract_all(
        lower_ascii(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram of ``length`` words, with its ``start`` index."""
    last_start = F.size("words") - F.col("length") + 1
    starts = F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    slice_args = F.col("start"), F.col("length")
    ngram_cols = {
        "hash": F.xxhash64(F.slice("word_hashes", *slice_args)),
        "ngram": F.array_join(F.slice("words", *slice_args), " "),
    }
    # Hash each word once instead of once per n-gram that contains it.
    hashed_df = df.withColumn(
        "word_hashes", F.transform("words", lambda word: F.xxhash64(word))
    )
    return (
        hashed_df.withColumn("start", starts)
        .withColumns(ngram_cols)
        .drop("words", "word_hashes")
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _consecutive_runs(positions: Column) -> Column:
    """Collapse consecutive integers in a sorted array into ``first``/``last`` ranges."""

    def find_bounds(step: int) -> Column:
        return F.filter(
            positions, lambda p, i: ~F.get(positions, i + step).eqNullSafe(p + step)
        )

    return F.zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda a, b: F.struct(a.alias("first"), b.alias("last")),
    )
