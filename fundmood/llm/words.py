"""Tokenize, hash and count words in Arrow batches without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use roughly 50 times as much memory as the input text.
SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace, in order."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # source text index of each word
    counts: np.ndarray  # word count of each text

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize and encode the texts. Null texts produce no words."""
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        row_ids = np.repeat(np.arange(len(counts)), counts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            row_ids,
            counts,
        )

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights in each text, given one weight per vocabulary entry."""
        return np.bincount(self.owners, weights[self.codes], len(self.counts))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def concat_bytes(strings: pa.Array) -> bytes:
    """Concatenate all strings into a single bytes object."""
    single_list = as_lists(strings.cast(pa.binary()), np.array([len(strings)]))
    return pc.binary_join(single_list, b"")[0].as_py()


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit multilinear hash over all bytes of each word. Words must be non-empty."""
    lengths = pc.binary_length(words).to_numpy()
    data = np.frombuffer(concat_bytes(words), np.uint8)
    multipliers = splitmix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    sums = np.add.reduceat(
        multipliers[positions_within_runs(lengths)] * data, lengths.cumsum() - lengths
    )
    return splitmix64(sums + lengths.astype(np.uint64))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``max_bytes`` each, without splitting any text.

    Unused Arrow memory is released after the last slice, since Python workers outlive their tasks.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // max_bytes)) + 1
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[..., Mapping[str, object]],
    schema: str,
    text_col: Column | str,
    *extra_cols: Column,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``batch_fn(texts, *extra_cols)`` on each slice.

    Null texts are passed as empty strings. All other columns of ``df`` stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_slices(*inputs: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(
                batch_fn(*(array[row_slice] for array in inputs)), schema=arrow_schema
            )
            for row_slice in text_slices(inputs[0], max_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    batch_udf = F.arrow_udf(process_slices, result_type).asNondeterministic()
    result = batch_udf(F.make_valid_utf8(F.coalesce(text_col, F.lit(""))), *extra_cols)
    struct_col = arrow_schema.names[0]
    with_struct = df.withColumn(struct_col, result)
    return with_struct.withColumns(
        {name: F.col(struct_col)[name] for name in arrow_schema.names}
    )


def count_words(docs: DataFrame, group: Column) -> DataFrame:
    """Return the ``count`` of each ASCII-lowercased ``word`` per ``group`` (a non-null string).

    Counts are pre-aggregated before the shuffle, so frequent words do not become hot keys.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], 4 * SLICE_BYTES):
                words = Words.of(pc.ascii_lower(batch["text"][row_slice]))
                groups = batch["group"][row_slice].dictionary_encode()
                stride = max(len(words.vocabulary), 1)
                keys = groups.indices.to_numpy().astype(np.int64)[words.owners] * stride
                keys, counts = np.unique(keys + words.codes, return_counts=True)
                cols = groups.dictionary.take(keys // stride), words.vocabulary.take(
                    keys % stride
                )
                yield pa.record_batch([*cols, counts], names=["group", "word", "count"])

    texts = docs.select(group.alias("group"), F.make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, "group string, word string, count long"
    )
    return partial_counts.groupBy("word", "group").agg(F.sum("count").alias("count"))
