"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share their hash functions and
are stored transposed, with one bit per language in every cell, so the AND of an n-gram's cells
gives all languages that contain it. Hits are counted per language and corrected for each filter's
false positive rate, which would otherwise favour the most saturated filter. The language with the
highest corrected count is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.llm.words import (
    Words,
    concat_bytes,
    count_words,
    splitmix64,
    text_slices,
    map_text_batches,
)
from fundmood.sources.scratch import checkpoint

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FILTER_CELLS = 2**20
MIN_SHARE = 5e-6
MAX_LANGUAGES = 256

_NUM_HASHES = 3

# Distinct words produce far more n-grams per byte than running text does.
_WORD_SLICE_BYTES = 2**18

# Exclude an n-gram that is over ten times as frequent in another language: it is likely quoted text.
_MIN_RELATIVE_SHARE = 0.1


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters: ``languages`` (largest first), per-cell ``masks`` and false positive rates."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positives: np.ndarray

    def containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a packed bitmask of the languages that contain each n-gram."""
        cell_masks = [
            self.masks.take(indices, axis=0)
            for indices in _cell_indices(ngrams, len(self.masks))
        ]
        return np.bitwise_and.reduce(cell_masks)

    def identify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's predicted language and its corrected n-gram hit rate."""
        words = Words.of(texts)
        word_indices, ngrams = hash_ngrams(words.vocabulary)
        language_masks = self.containing(ngrams)

        def count_per_text(weights: np.ndarray | None) -> np.ndarray:
            return words.total(
                np.bincount(word_indices, weights, len(words.vocabulary))
            )

        n_ngrams = count_per_text(None)
        scores = np.zeros((len(self.languages) + 1, len(texts)))
        for lang_index, fp_rate in enumerate(self.false_positives):
            hits = count_per_text(
                language_masks[:, lang_index // 8] >> lang_index % 8 & 1
            )
            scores[lang_index] = (hits / np.maximum(n_ngrams, 1) - fp_rate) / max(
                1 - fp_rate, 1e-9
            )
        scores = scores.clip(0, 1)
        best_indices = np.where(
            n_ngrams > 0, scores.argmax(axis=0), len(self.languages)
        )
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        return {"lang_pred": labels[best_indices], "lang_score": scores.max(axis=0)}


def fit_language_filters(
    docs: DataFrame,
    cells: int = FILTER_CELLS,
    min_share: float = MIN_SHARE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageFilters:
    """Fit filters on the full ``text`` of all documents with a ``lang``, including duplicates.

    A filter only includes n-grams with a relative frequency of at least ``min_share`` in its
    language, so it holds at most ``1 / min_share`` of them. The model has ``cells`` bits per
    language. Languages whose texts contain no letters are skipped. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    counts = checkpoint(_count_ngrams(docs.filter(F.col("lang").isNotNull())))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    if totals.count() > max_languages:
        raise ValueError(
            f"the documents have more than max_languages={max_languages} languages"
        )

    shares = counts.join(F.broadcast(totals), "lang")
    shares = shares.withColumn("share", F.col("count") / F.col("total"))
    frequent_ngrams = shares.filter(F.col("share") >= min_share)
    with_max_share = frequent_ngrams.withColumn(
        "top", F.max("share").over(Window.partitionBy("ngram"))
    )
    typical_ngrams = with_max_share.filter(
        F.col("share") >= _MIN_RELATIVE_SHARE * F.col("top")
    )

    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(cells, bool)
        bits[
            np.concatenate(
                _cell_indices(group["ngram"].to_numpy().view(np.uint64), cells)
            )
        ] = True
        language = group.select(["lang", "total"]).slice(0, 1)
        return language.append_column("bits", pa.array([np.packbits(bits).tobytes()]))

    filters = typical_ngrams.select("lang", "total", "ngram").groupBy("lang")
    filters = filters.applyInArrow(
        build_filter, "lang string, total long, bits binary"
    ).toArrow()
    return _transpose_filters(
        filters.sort_by([("total", "descending"), ("lang", "ascending")]), cells
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) based on the full text, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language with the most training text.
    """
    return map_text_batches(
        docs, filters.identify, "lang_pred string, lang_score double", "text"
    )


def hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every n-gram of 2 to ``MAX_NGRAM_LENGTH`` characters.

    Words are lower-cased and padded with spaces. Each run of non-letters becomes a single space.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words).cast(pa.string()), " ", ""
    )
    normalized = pc.replace_substring_regex(padded, r"[^\pL\pM]\PL*", " ")
    code_points = np.frombuffer(
        concat_bytes(normalized).decode().encode("utf-32-le"), np.uint32
    )
    char_to_word = np.repeat(
        np.arange(len(words)), pc.utf8_length(normalized).to_numpy()
    )

    word_indices = []
    ngram_hashes = []
    hashes = splitmix64(code_points.astype(np.uint64))
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = splitmix64(hashes[:-1] + code_points[offset:])
        in_same_word = char_to_word[:-offset] == char_to_word[offset:]
        word_indices.append(char_to_word[offset:][in_same_word])
        ngram_hashes.append(hashes[in_same_word])
    return np.concatenate(word_indices), np.concatenate(ngram_hashes)


def _cell_indices(ngrams: np.ndarray, cells: int) -> list[np.ndarray]:
    """Compute each n-gram's Bloom filter cell indices using double hashing."""
    start = ngrams.astype(np.uint32)
    step = (ngrams >> 32).astype(np.uint32) | 1
    return [(start + probe * step) % cells for probe in range(_NUM_HASHES)]


def _count_ngrams(docs: DataFrame) -> DataFrame:
    """Return the ``count`` per ``lang`` and ``ngram``, splitting each distinct word only once."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            b[part]
            for b in batches
            for part in text_slices(b["word"], _WORD_SLICE_BYTES)
        )
        for batch in slices:
            word_indices, ngrams = hash_ngrams(batch["word"])
            ngram_rows = pa.table(batch.select(["group", "count"]).take(word_indices))
            ngram_rows = ngram_rows.append_column(
                "ngram", pa.array(ngrams.view(np.int64))
            )
            grouped = ngram_rows.group_by(["group", "ngram"], use_threads=False)
            sums = grouped.aggregate([("count", "sum")])
            yield from sums.rename_columns(
                {"group": "lang", "count_sum": "count"}
            ).to_batches()

    word_counts = count_words(docs, F.col("lang").cast("string"))
    partial_counts = word_counts.mapInArrow(
        count_partition_ngrams, "lang string, ngram long, count long"
    )
    return partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))


def _transpose_filters(filters: pa.Table, cells: int) -> LanguageFilters:
    """Transpose the per-language bit arrays into one language bitmask per cell."""
    masks = np.zeros((cells, (len(filters) + 7) // 8), np.uint8)
    fill_ratios = np.zeros(len(filters))
    for lang_index, packed in enumerate(filters["bits"].to_pylist()):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=cells)
        masks[:, lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(
        tuple(filters["lang"].to_pylist()), masks, fill_ratios**_NUM_HASHES
    )
